"""Packing of documents into training sequences along a space-filling curve.

Each document's token counts, hashed to a vector, are projected to a few dimensions. A Hilbert curve
through them gives a key that is close for similar documents. The documents, sorted by that key, form
one long row of tokens that is cut every `length` tokens, so a sequence holds neighbours on the curve
and only the last one needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blocktables.llm.storage import join_stored, stored
from blocktables.llm.words import find_words, hash_spans, slices
from blocktables.tables import read_table

DIMENSIONS, BITS = 4, 12
FEATURES = 256
_PROJECTION = np.random.default_rng(11).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
#: Words whose tokens a worker remembers.
REMEMBERED = 1_500_000


def split_stops(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Make the full stop or comma after an a-z letter a word of its own, as tokenizers do, so that fewer words differ."""
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)] | 32
    cut = (ends - starts > 1) & ((last == ord(".")) | (last == ord(","))) & (before >= ord("a")) & (before <= ord("z"))
    extra = np.concatenate([[0], np.cumsum(cut)])
    at = np.arange(len(starts)) + extra[:-1]
    spans = np.empty((2, len(starts) + extra[-1]), np.int64)
    spans[:, at] = starts, ends - cut
    spans[:, at[cut] + 1] = ends[cut] - 1, ends[cut]
    return data, spans[0], spans[1], rows + extra[rows]


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and never join what it separates.

    Each distinct word is tokenized once and then found by its hash, as long as it is remembered.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.tokens = np.concatenate([self.tokens, np.fromiter((i for ids in found for i in ids), np.uint32)])
        hashes = np.concatenate([self.hashes, hashes])
        numbers = np.concatenate([self.numbers, np.arange(len(found)) + len(self.ends)])
        self.ends = np.concatenate([self.ends, np.cumsum([len(ids) for ids in found], dtype=np.int64) + self.ends[-1]])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.numbers = hashes[order], numbers[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's offset in it."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        data, starts, ends, rows = split_stops(*find_words(texts, fold=False))
        hashes, first, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            self._learn(hashes[new], [data[starts[k]:ends[k]].tobytes().decode() for k in first[new]])
        numbers = self.numbers[np.searchsorted(self.hashes, hashes)][inverse]
        starts = self.ends[numbers - 1]
        sizes = self.ends[numbers] - starts
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.tokens[np.arange(after[-1]) + np.repeat(starts - after[:-1], sizes)]
        return ids, after[rows]


@lru_cache(1)
def _encoder(tokenizer: str) -> WordEncoder:
    """A worker keeps its encoder, and so the words that it knows, from task to task."""
    return WordEncoder(tokenizer)


def _tokenize(shared, end: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches, most=1 << 22):
            ids, offsets = encoder.encode(batch["text"])
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            vectors = np.bincount(rows * FEATURES + (ids * np.uint32(2654435761) >> np.uint32(24)), minlength=batch.num_rows * FEATURES).reshape(-1, FEATURES)
            points = vectors @ _PROJECTION / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
            tokens = [np.append(ids[a:b], np.uint32(end)).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(tokens, pa.binary()), pa.array(np.diff(offsets) + 1), pa.FixedSizeListArray.from_arrays(
                    pa.array(points.ravel().astype(np.float64)), DIMENSIONS).cast(pa.list_(pa.float64()))], ["id", "tokens", "n", "point"])
    return tokenize


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along a Hilbert curve of integer points (rows) with coordinates below 2^bits."""
    x = points.T.astype(np.int64).copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of each smaller cube
        below = level - 1
        for axis in x:
            turned = (axis & level) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
        level >>= 1
    for k in range(1, len(x)):  # Gray code
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _curve_key(means: list[float], spreads: list[float]):
    @F.pandas_udf("long")
    def key(points: pd.Series) -> pd.Series:
        scaled = (np.stack(points.to_numpy()) - means) / spreads
        cells = np.clip((np.tanh(scaled) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
        return pd.Series(hilbert_keys(cells.astype(np.int64)))
    return key


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = 0
    for batch in batches:
        ends = np.cumsum(batch["n"].to_numpy()) + at
        yield pa.RecordBatch.from_arrays([batch["row"], batch["part"], batch["n"], pa.array(ends - batch["n"].to_numpy())], ["row", "part", "n", "start"])
        at = int(ends[-1]) if len(ends) else at


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                pieces = []
                for own, tokens, n, at in zip(*(batch[c][row:row + 500].to_pylist() for c in ("id", "tokens", "n", "at"))):
                    done = 0
                    while done < n:
                        size = min(n - done, length - (at + done) % length)
                        pieces.append((own, done, size, tokens[4 * done:4 * (done + size)], n, (at + done) // length, (at + done) % length))
                        done += size
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), kinds)],
                                                 ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 4096, end: int = 2) -> DataFrame:
    """The pieces of all documents in sequences of `length` tokens.

    One row per piece: the document's id, `start` (its tokens before the piece), `length`, `ids` (unsigned
    32-bit little-endian), `doc_tokens`, `sequence_id`, and `offset` in that sequence. `tokenizer` is the
    content of a tokenizer file; each document ends with the token `end`. Null and empty texts have that
    token alone. Every row is a document of its own, also if it repeats another or has no id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    tokens = stored(texts.mapInArrow(_tokenize(spark.sparkContext.broadcast(tokenizer), end), "id long, tokens binary, n long, point array<double>").withColumn(
        "row", F.monotonically_increasing_id()), "tokens")
    axes = [F.col("point")[k] for k in range(DIMENSIONS)]
    scale = tokens.agg(*[F.avg(a) for a in axes], *[F.stddev_pop(a) for a in axes]).first()
    key = _curve_key([x or 0.0 for x in scale[:DIMENSIONS]], [x or 1.0 for x in scale[DIMENSIONS:]])
    # Copies share a key; the hash of their row splits them over the ranges.
    keyed = stored(tokens.select("row", "n", key("point").alias("key"), F.xxhash64("row").alias("tie")), "curve")
    along = keyed.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("row", "n", F.spark_partition_id().cast("long").alias("part"))
    placed = stored(along.mapInArrow(_positions, "row long, part long, n long, start long"), "places")
    # One row per range, so this window stays small.
    before = placed.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    places = stored(placed.join(F.broadcast(before), "part").select("row", (F.col("start") + F.col("before")).alias("at")), "positions")
    return join_stored(tokens, places, "row").select("id", "tokens", "n", "at").mapInArrow(
        _cut(length), "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """The `documents` table in sequences of 4096 tokens; each piece's tokens are given by their checksum.

    The tokenizer is `word_bpe_49k.json` in the folder that the environment variable TOKENIZER_DIR names, unless a file is given.
    """
    pieces = pack_documents(read_table(spark, tables, "documents"), read_tokenizer(tokenizer_file))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def read_tokenizer(file: str | None = None) -> str:
    """The content of a tokenizer file, read on the driver, since executors may not have it."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
