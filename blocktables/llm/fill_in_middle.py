"""Fill-in-the-middle training texts.

A document is cut in three, and its pieces are written in another order between markers, so that a
model learns to write what is missing between a prefix and a suffix. Cuts fall between units: words of
the letters A-Z, and any other character by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.tables import read_table

#: Bytes of text in a block of the index.
BLOCK = 4096
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


class UnitIndex:
    """Finds any unit of a text by a Fenwick tree over blocks of its bytes.

    The tree holds how many units and how many code points start in each block, so a search steps down
    through it and then reads a single block.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        letters = _LETTER[data]
        self.points = (data & 0xC0) != 0x80
        self.units = self.points.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        self.blocks = -(-len(data) // BLOCK)
        before = np.zeros((2, self.blocks + 1), np.int64)
        if self.blocks:
            starts = np.arange(0, len(data), BLOCK)
            before[:, 1:] = np.cumsum([np.add.reduceat(x, starts, dtype=np.int64) for x in (self.units, self.points)], axis=1)
        nodes = np.arange(self.blocks + 1)
        self.tree = before - before[:, nodes & (nodes - 1)]
        self.n = int(before[0, -1])

    def points_before(self, unit: int) -> int:
        """How many code points precede the unit with this number; all of them, if there are no more units."""
        at = points = 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if at + step <= self.blocks and self.tree[0, at + step] <= unit:
                at += step
                unit -= int(self.tree[0, at])
                points += int(self.tree[1, at])
        if at == self.blocks:
            return points
        block = slice(at * BLOCK, (at + 1) * BLOCK)
        return points + int(np.count_nonzero(self.points[block][:np.flatnonzero(self.units[block])[unit]]))


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Each text's units, and the code points before its two cuts."""
    rows = []
    for text, *draws in zip(texts.cast(pa.large_binary()), one.to_pylist(), other.to_pylist()):
        index = UnitIndex(text.as_py())
        rows.append((index.n, *(index.points_before(k) for k in sorted(draw % (index.n + 1) for draw in draws))))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ((), (), ()))], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1, plain: int = 10,
                   suffix_first: int = 20) -> DataFrame:
    """Per document: id, `n` units, `form`, `prefix_chars`, `middle_chars` and the training text, `output`.

    Of 100 documents about `plain` stay as they are. Of the others, `suffix_first` in 100 take the form
    `spm` (suffix, prefix, middle), the rest `psm`. All draws come from a hash of `seed` and the id, so a rerun
    gives the same texts, and rows that repeat an id share their draws. Empty and null texts and those that
    contain a marker stay plain, and a plain text has no cuts. A row without an id is treated as if its id were
    empty. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                       *[draw(k).alias(f"draw{k}") for k in range(4)]).withColumn(
        "cut", F.arrow_udf(_cuts, "n long, first long, second long")("text", "draw0", "draw1"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain), "plain").when(
        F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle, suffix = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first), F.substr("text", second + 1)
    output = F.when(F.col("form") == "plain", F.col("text")).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("id").alias(id_column), F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The document that a training text was made of."""
    order = lambda first, second, pieces: F.regexp_replace(output, f"(?s)^{first}(.*){second}(.*){MIDDLE}(.*)$", pieces)
    return F.when(form == "plain", output).when(form == "psm", order(PREFIX, SUFFIX, "$1$3$2")).otherwise(order(SUFFIX, PREFIX, "$2$3$1"))


def infilling_digests(spark: SparkSession, tables: str) -> DataFrame:
    """How each of `documents` is cut, with digests of its training text and of the document read back from that."""
    rows = fill_in_middle(read_table(spark, tables, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
