"""Quality classification by importance resampling.

Two generative models over hashed n-grams, one of the texts known to be good and one of the raw
corpus, give each document the logarithm of their probability ratio. The documents with the largest
ratios, perturbed by Gumbel noise, are a sample of the raw corpus that looks like the good texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.counts import corpus_counts, row_sums
from blocktables.llm.storage import join_stored, numbered, stored
from blocktables.llm.words import mix, slices, word_hashes
from blocktables.tables import read_table

BUCKETS = 1 << 20
#: Ratios that chance explains, by this many standard deviations, count as one.
CERTAIN = 3.0
#: How far the log-weights stretch from the limit (0) to a typical good document.
SHARPNESS = 20.0


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct words of each text (the first half) and of all its word pairs (the second)."""
    words, offsets = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct = np.unique(rows * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))
    within = rows[1:] == rows[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:] * np.uint64(0xA0761D6478BD642F))[within] % np.uint64(BUCKETS)
    return (np.concatenate([distinct % BUCKETS, pairs.astype(np.int64) + BUCKETS]),
            np.concatenate([distinct // BUCKETS, rows[1:][within]]))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket the log of its share of the target's n-grams over its share of all; 0 where chance explains it."""
    ratios = []
    for raw, target in zip(np.split(counts[0], 2), np.split(counts[1], 2)):
        share = target.sum() / max(1, raw.sum())
        expected = raw * share
        far = np.abs(target - expected) >= CERTAIN * np.sqrt(expected * (1 - share) + 1)
        ratios.append(np.where(far, np.log((target + 1) / (expected + 1)), 0))
    return np.concatenate(ratios).astype(np.float32)


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for batch in slices(batches):
            found, rows = ngram_buckets(batch["text"])
            single, n = found < BUCKETS, batch.num_rows
            pairs = np.bincount(rows[~single], minlength=n)
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["id"], pa.array(np.bincount(rows[single], minlength=n)),
                pa.array(row_sums(ratios[found[single]], rows[single], n)),
                pa.array(row_sums(ratios[found[~single]], rows[~single], n) / np.maximum(pairs, 1))],
                ["row", "id", "n_words", "words", "pairs"])
    return score


def largest(rows: DataFrame, key: str, k: int, precision: int = 10_000) -> DataFrame:
    """The `k` rows with the largest `key` (ties: smallest id). Only rows near the limit are sorted."""
    n = rows.count()
    if k >= n:
        return rows
    share = 1 - k / max(1, n)
    low, high = rows.agg(F.percentile_approx(key, [max(0.0, share - 2 / precision), min(1.0, share + 2 / precision)], precision)).first()[0]
    sure = rows.where(F.col(key) > high)
    near = rows.where(F.col(key).between(low, high)).orderBy(F.desc(key), "id")
    return sure.union(near.limit(max(0, k - sure.count())))


def resample(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text", examples: int = 100_000,
             lost: float = 0.005, seed: int = 7, row_column: str | None = None) -> DataFrame:
    """(id, log_weight) of the documents chosen as being like the good ones.

    With `row_column`, a number that no two rows share, the chosen are named by it instead of their id.

    `good` has the ids of known good documents, of which up to `examples` (those with the smallest hash)
    are used: four fifths fit the target model, the rest set the limit, below which a share of `lost` of
    them lies. As many documents are drawn as have a weight above the limit. A weight is the lower of
    two, one by words and one by word pairs, since a few insults in good prose show only in the words.

    Texts without words are never chosen, nor are rows without an id, unless they have such a number. Without any usable good document
    nothing is known against any text, and all with words stay. Rows that repeat an id are judged one by one.
    """
    spark = docs.sparkSession
    name = row_column or id_column
    texts = docs.select(F.col(name).cast("long").alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("row is not null")
    chosen = stored(good.select(F.col(id_column).cast("long").alias("id")).where("id is not null").distinct().select(
        "id", F.xxhash64("id", F.lit(seed)).alias("h")).orderBy("h").limit(examples).select("id", (F.pmod("h", F.lit(5)) > 0).alias("target")), "examples")
    counts = corpus_counts(join_stored(texts, chosen, "id", "left", entries=examples), ngram_buckets, 2 * BUCKETS)
    shared = spark.sparkContext.broadcast(log_ratios(counts))
    scores = stored(texts.mapInArrow(_score(shared), "row long, id long, n_words long, words double, pairs double").where("n_words > 0"), "weights")
    limits = join_stored(scores, chosen.where("not target"), "id", entries=examples).agg(
        *[F.least(F.percentile_approx(c, lost, 10_000), F.lit(-1e-3)) for c in ("words", "pairs")]).first()
    weight = F.least(*[F.col(c) / -(limit or -1e-3) for c, limit in zip(("words", "pairs"), limits)]) + 1
    uniform = (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighted = scores.select(F.col("row").alias("id"), (F.lit(SHARPNESS) * weight).alias("log_weight"), (
        F.lit(SHARPNESS) * weight - F.log(-F.log(uniform))).alias("key"))
    return largest(weighted, "key", weighted.where("log_weight >= 0").count()).select(F.col("id").alias(name), "log_weight")


def good_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that `labels` calls good and not toxic."""
    return read_table(spark, tables, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The part of the `documents` table that resembles its good documents."""
    return resample(read_table(spark, tables, "documents"), good_labels(spark, tables))


def keep_good(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chosen documents with all their columns. Each row is judged by its own text, also without an id."""
    rows = numbered(docs)
    texts = rows.select("number", F.col("doc")[id_column].alias("id"), F.col("doc")[text_column].alias("text"))
    chosen = resample(texts, good.select(F.col(id_column).alias("id")), "id", row_column="number").select("number")
    return join_stored(rows, stored(chosen, "good"), "number", "left_semi").select("doc.*")
