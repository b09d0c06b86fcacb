"""The raw day log: headerless, unquoted, tab-separated text, one file set per day.

Eight cells per line: block_id, tx_id, proposer, payer, authorizers,
unix_time, event_type, payload. Lines are built as whole strings, so no CSV
quoting or escaping ever touches the payload; tabs, carriage returns and
newlines inside cells become spaces and NULL becomes an empty cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FIELDS = ["block_id", "tx_id", "proposer", "payer", "authorizers", "unix_time", "event_type", "payload"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "unix_time" else T.StringType()) for c in RAW_FIELDS]
    + [T.StructField("corrupt_line", T.StringType())]
)


def _cell(c: Column) -> Column:
    return F.coalesce(F.translate(c.cast("string"), "\t\r\n", "   "), F.lit(""))


def raw_line(df: DataFrame) -> Column:
    """The tab-joined line of a raw row; payload trailing white space is removed first."""
    cells = [F.col(c) for c in RAW_FIELDS]
    cells[-1] = F.regexp_replace(F.col("payload"), r"\s+$", "")
    return F.concat_ws("\t", *[_cell(c) for c in cells])


def write_raw_log(rows: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Write raw rows as one day's text files under `path`, replacing what was there.

    With `order`, lines are range-partitioned and sorted on it, so part files
    read in sequence give the write order.
    """
    out = rows
    if order:
        out = out.orderBy(*order)
    out.select(raw_line(out).alias("value")).write.mode("overwrite").option("compression", "none").text(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw day files with the declared eight-column schema, keeping malformed lines.

    A line with other than eight cells or a non-integer unix_time gives a row
    whose eight columns are NULL and whose `corrupt_line` holds the line.
    `log_file` is the `yyyy-MM-dd.tsv` name found in the file's path.
    """
    df = (spark.read.schema(RAW_SCHEMA).option("sep", "\t").option("quote", "\u0000").option("escape", "\u0000")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "corrupt_line")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "").option("emptyValue", "").option("recursiveFileLookup", "true")
          .csv(path))
    bad = F.col("corrupt_line").isNotNull()
    return df.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in RAW_FIELDS],
        F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}-\d{2}-\d{2}\.tsv)", 1).alias("log_file"),
        "corrupt_line",
    )
