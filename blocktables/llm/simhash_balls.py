"""Near-duplicate documents by SimHash, found by balls of fingerprints that meet in the middle.

Two fingerprints link when they differ in at most three of 64 bits. Every fingerprint emits all variants within
half that radius, which is one bit. As three is odd, it does so three times, each time without a third of its bits:
one differing bit lies in a third, and without that at most two are left, so that the balls meet. Fingerprints
that meet no other are done.

Those that do are verified exactly, again by balls: all emit their variants within one bit, and those with an odd number
of ones also variants of two flipped bits. Around a common variant, whoever is one bit away lies within three bits of
everyone else there, so one of them links to all. No pairs are made, and at most 1,057 fingerprints can meet.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktables.llm.components import components
from blocktables.llm.storage import join_stored, stored
from blocktables.tables import read_table

#: Seed of the shingles' hashes.
SEED = 42
_THIRDS = [range(0, 21), range(21, 42), range(42, 64)]
#: Hashes whose bits are counted at once.
_AT_ONCE = 1 << 14


def _bits(*places: int) -> int:
    """A signed 64-bit number with ones at these places."""
    value = sum(1 << k for k in places)
    return value - (1 << 64) if value >> 63 else value


def simhash(text: bytes, width: int = 3) -> int:
    """The fingerprint of a text, signed: each bit is one if more than half of the shingles' hashes have it.

    A shingle is `width` words joined by spaces, repeats included; a text with fewer words is one shingle. Words are runs
    without ASCII white space, with A-Z lower-cased. Without words, the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[width - 1:] or ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _AT_ONCE):
        part = hashes[k:k + _AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_py() or b"", width) for x in texts.cast(pa.large_binary())], pa.int64())
    return F.arrow_udf(fingerprints, "long")


def with_company(prints: DataFrame) -> DataFrame:
    """The rows of `prints` (node, fingerprint) that may have another fingerprint within three bits; none that has is left out."""
    variants = F.array(*[F.struct(F.lit(_bits(*kept)).alias("kept"), F.lit(flip).alias("flip"))
                         for third in _THIRDS for kept in [[k for k in range(64) if k not in third]] for flip in (0, *map(_bits, kept))])
    met = prints.select("node", "fingerprint", F.explode(variants).alias("v")).select(
        "node", F.col("fingerprint").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.flip")).alias("variant"))
    near = Window.partitionBy("variant").orderBy("node")
    others = met.select("node", F.coalesce(F.lag("node").over(near), F.lead("node").over(near)).alias("other"))
    return prints.join(others.where("other is not null").select("node").distinct(), "node")


def links_within_three(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes of `prints` whose fingerprints differ in at most three bits.

    Of two fingerprints three bits apart, one has an even and one an odd number of ones, and two of the three bits lie in
    the same half. The odd one flips those two, the even one the third.
    """
    near = F.lit([0, *map(_bits, range(64))])
    far = F.lit([_bits(*pair) for half in (range(32), range(32, 64)) for pair in combinations(half, 2)])
    odd = F.bit_count("fingerprint") % 2 == 1
    flips = [prints.select("node", "fingerprint", F.explode(near).alias("flip"), F.lit(True).alias("near")),
             prints.where(odd).select("node", "fingerprint", F.explode(far).alias("flip"), F.lit(False).alias("near"))]
    met = flips[0].union(flips[1]).select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "near")
    leader = F.min(F.when(F.col("near"), F.col("node"))).over(Window.partitionBy("variant"))
    return met.select(leader.alias("a"), F.col("node").alias("b")).where("a <> b").distinct()


def simhash_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3) -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`, the smallest id that links reach.

    Equal fingerprints link too, also those of texts without words (null, empty, white space), which are all 0. Every row
    is judged by its own text, also where rows repeat an id. A row without an id forms no link, and has no component
    unless another row has its fingerprint. Other columns are ignored.
    """
    signed = stored(docs.select(F.col(id_column).cast("long").alias("id"), _fingerprints(width)(
        F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("fingerprint")), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where(
        "first is not null").withColumn("node", F.monotonically_increasing_id()), "distinct-fingerprints")
    reached = components(links_within_three(stored(with_company(prints.select("node", "fingerprint")), "company")))
    linked = stored(prints.join(reached, "node"), "linked")
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stored(prints.where("copies > 1").join(linked, "node", "left_anti").select("fingerprint", F.col("first").alias("component_id")).union(
        linked.join(least, "component").select("fingerprint", "component_id")), "known")
    return join_stored(signed, known, "fingerprint", "left").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints and near-duplicate components of the `documents` table."""
    return simhash_components(read_table(spark, tables, "documents"))
