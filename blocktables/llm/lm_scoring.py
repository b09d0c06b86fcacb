"""Language-model scoring by cross-entropy difference.

A target and a background bigram model share one vocabulary and one smoothing. Each token's loss
under the target model less its loss under the background model, averaged over a document, says how
much more the document resembles the target than the corpus at large: the lower, the closer. A document
is scored without the counts that it gave to either model, so that those of the target don't know it by heart.

Every word and every pair of words has a count of its own, so the models grow with the corpus. No task holds
them whole: the documents are cut into chunks, each chunk sends its own distinct words (then pairs) with their
counts to the parts of the key range, and gets back the corpus's counts of just these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.counts import row_sums
from blocktables.llm.quality_resampling import good_labels
from blocktables.llm.storage import join_stored, stored
from blocktables.llm.words import mix, slices, word_hashes
from blocktables.tables import read_table

#: Bytes of text in a chunk, save where a single document has more.
CHUNK = 1 << 23
#: The key range has as many parts as there are chunks, so that neither outgrows a task, and so many at least.
LEAST_PARTS = 64
#: Weight of the single-word model, in occurrences of the preceding word.
SMOOTHING = 50.0
#: Keys of a document's start, which precedes its first word, and of any word that occurs once in the corpus.
START, OTHER = np.uint64(0x5851F42D4C957F2D), np.uint64(0)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ASKED, _TOTALS = "chunk long, part long, keys binary, counts binary", "chunk long, part long, totals binary"


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: most are small."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.int64).reshape(-1, 1).view(np.uint8).T.tobytes())


def unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_py()), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of the documents as one compressed value."""
    for batch in slices(batches, most=CHUNK):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["docs"])


class Chunk:
    """The tokens of some documents, as places in the sorted distinct `words` that they have."""

    def __init__(self, docs: pa.Scalar):
        table = pa.ipc.open_stream(docs.as_buffer()).read_all()
        self.ids = table["id"]
        hashes, offsets = word_hashes(table["text"].combine_chunks())
        self.sizes = np.diff(offsets)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.trained = table["target"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False).astype(bool)[self.rows]
        self.first = np.zeros(len(hashes), bool)
        self.first[offsets[:-1][self.sizes > 0]] = True
        self.words, at = np.unique(np.concatenate([[START], hashes]), return_inverse=True)
        self.start, self.tokens = at[0], at[1:]

    def counts(self, found: np.ndarray, size: int) -> np.ndarray:
        """How often each place is found: in all documents, and in those of the target."""
        return np.stack([np.bincount(found, minlength=size), np.bincount(found[self.trained], minlength=size)])

    def word_counts(self) -> np.ndarray:
        counts = self.counts(self.tokens, len(self.words))
        counts[:, self.start] = self.first.sum(), (self.first & self.trained).sum()
        return counts

    def find_pairs(self, totals: np.ndarray) -> None:
        """Take the words that the corpus has only once as one, and set `before`, `pairs` and each token's `pair`."""
        known = totals[0] > 1
        self.tokens = np.where(known[self.tokens], self.tokens, len(self.words))
        self.before = np.concatenate([[self.start], self.tokens[:-1]])[:len(self.tokens)]
        self.before[self.first] = self.start
        keys = np.append(self.words, OTHER)
        self.pairs, self.pair = np.unique(mix(keys[self.before] * _STEP + keys[self.tokens]), return_inverse=True)

    def pair_counts(self) -> np.ndarray:
        return self.counts(self.pair, len(self.pairs))

    def own(self, found: np.ndarray) -> np.ndarray:
        """How often each token's place is found in the token's own document."""
        _, at, counts = np.unique(self.rows * (int(found.max(initial=0)) + 1) + found, return_inverse=True, return_counts=True)
        return counts[at]


def _asked(chunk: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """Sorted keys and their counts, cut by the parts of the key range."""
    edges = [*np.searchsorted(keys, np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)), len(keys)]
    cuts = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table([
        pa.array([chunk] * len(cuts), pa.int64()), pa.array([k for k, _, _ in cuts], pa.int64()),
        pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in cuts], pa.binary()),
        pa.array([packed(counts[:, a:b]) for _, a, b in cuts], pa.binary())], ["chunk", "part", "keys", "counts"])


def _add(asked: pa.Table) -> pa.Table:
    """What the rest of the corpus adds to the counts of the keys that each chunk has in one part: mostly nothing, which compresses well.

    A row of chunk -1 sums up the part's words: how many occur more than once, then all occurrences and those
    of words that occur once, for either model.
    """
    own = [np.cumsum(unpacked(x).view(np.uint64)) for x in asked["keys"]]
    counts = np.concatenate([unpacked(x).reshape(2, -1) for x in asked["counts"]], axis=1)
    keys, at = np.unique(np.concatenate(own), return_inverse=True)
    totals = np.stack([np.bincount(at, c, minlength=len(keys)) for c in counts]).astype(np.int64)
    words = totals[:, keys != START]
    summary = np.array([(words[0] > 1).sum(), *words.sum(axis=1), *words[:, words[0] == 1].sum(axis=1)], np.int64)
    ends = np.cumsum([len(x) for x in own])
    replies = [packed(totals[:, at[end - len(x):end]] - counts[:, end - len(x):end]) for x, end in zip(own, ends)]
    return pa.table([pa.array([*asked["chunk"].to_pylist(), -1], pa.int64()), pa.array([asked["part"][0].as_py()] * (len(own) + 1), pa.int64()),
                     pa.array([*replies, packed(summary)], pa.binary())], ["chunk", "part", "totals"])


def _joined(totals: pa.Table, own: np.ndarray) -> np.ndarray:
    """The corpus's counts of a chunk's keys, in their order: its own and those that it got back."""
    return own + np.concatenate([np.zeros((2, 0), np.int64), *(unpacked(x).reshape(2, -1) for x in totals.sort_by("part")["totals"])], axis=1)


def _ask_words(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["chunk"].to_pylist(), batch["docs"]):
                chunk = Chunk(docs)
                yield from _asked(number, chunk.words, chunk.word_counts(), parts).to_batches()
    return ask


def _ask_pairs(parts: int):
    def ask(texts: pa.Table, words: pa.Table) -> pa.Table:
        chunk = Chunk(texts["docs"][0])
        chunk.find_pairs(_joined(words, chunk.word_counts()))
        return _asked(texts["chunk"][0].as_py(), chunk.pairs, chunk.pair_counts(), parts)
    return ask


def _score(known: int, occurrences: np.ndarray, once: np.ndarray):
    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        chunk, of_pairs = Chunk(texts["docs"][0]), totals["of_pairs"]
        words = _joined(totals.filter(pc.invert(of_pairs)), chunk.word_counts())
        chunk.find_pairs(words)
        words = np.concatenate([words, once[:, None]], axis=1)
        pairs = _joined(totals.filter(of_pairs), chunk.pair_counts())
        token = chunk.own(chunk.tokens)
        own = [token, np.where(chunk.first, 1, np.roll(token, 1)), chunk.own(chunk.pair)]
        losses = []
        for k, share in enumerate((1, chunk.trained)):
            token, context, both = (c[k][at] - o * share for c, at, o in zip((words, words, pairs), (chunk.tokens, chunk.before, chunk.pair), own))
            # Both models give a word that they haven't seen the same chance, however small the target is.
            unseen = 0.5 * max(occurrences[k], 1) / occurrences[0]
            loss = -np.log((both + SMOOTHING * (token + unseen) / (occurrences[k] + unseen * (known + 1))) / (context + SMOOTHING))
            losses.append(pa.array(row_sums(loss, chunk.rows, len(chunk.sizes)) / np.maximum(chunk.sizes, 1), mask=chunk.sizes == 0))
        return pa.table([chunk.ids, pa.array(chunk.sizes), losses[1], losses[0]], ["id", "n_tokens", "target_loss", "background_loss"])
    return score


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, `n_tokens`, mean `target_loss` and `background_loss` in nats, and `score`, their difference.

    `target` has the ids of the documents to resemble; all documents are the background. Texts without
    words have no tokens and null losses. Rows that repeat an id are scored one by one and share their
    mark; a row without an id is scored and never a target. With no target, its losses are those of even chance.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    marked = stored(target.select(F.col(id_column).cast("long").alias("id")).where("id is not null").distinct().withColumn("target", F.lit(True)), "target")
    cut = join_stored(texts, marked, "id", "left").mapInArrow(_cut, "docs binary")
    chunks = stored(cut.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    parts, dealt = max(LEAST_PARTS, chunks.count()), chunks.groupBy("chunk")
    words = stored(chunks.mapInArrow(_ask_words(parts), _ASKED).groupBy("part").applyInArrow(_add, _TOTALS), "words")
    summary = sum((unpacked(x) for x in words.where("chunk < 0").toArrow()["totals"]), np.zeros(5, np.int64))
    words = words.where("chunk >= 0")
    asked = dealt.cogroup(words.groupBy("chunk")).applyInArrow(_ask_pairs(parts), _ASKED)
    pairs = stored(asked.groupBy("part").applyInArrow(_add, _TOTALS).where("chunk >= 0"), "pairs")
    totals = words.withColumn("of_pairs", F.lit(False)).union(pairs.withColumn("of_pairs", F.lit(True)))
    scored = dealt.cogroup(totals.groupBy("chunk")).applyInArrow(
        _score(int(summary[0]), summary[1:3], summary[3:]), "id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumnRenamed("id", id_column).withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much closer each of `documents` is to the documents labelled good than to the whole table."""
    return cross_entropy_difference(read_table(spark, tables, "documents"), good_labels(spark, tables))
