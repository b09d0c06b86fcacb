"""Removal of boilerplate lines by their frequency within a site.

A line that stands on a large share of one host's pages is a menu, a notice or a slogan there. The
same line on another host, where it is rare, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.storage import join_stored, stored
from blocktables.tables import read_table


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(host, lines): the hashes of each host's boilerplate lines, for `docs` (host, text).

    A host with n lines a page has at most n / max_ratio of them, so the arrays stay small.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _key))
    found = docs.select("host", F.explode(lines).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    totals = stored(docs.groupBy("host").agg(F.count(F.lit(1)).alias("total")), "hosts")
    return join_stored(found, totals, "host").where(F.col("pages") > max_ratio * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text",
                    max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Per document: id, `text` without boilerplate lines, and `n_dropped`, how many lines went.

    A line goes if more than `max_ratio` of its host's pages, and `min_pages` at least, contain it. White
    space around a line makes no difference; blank lines stay. Null texts stay null and count as pages;
    rows without a host form one site. Repeated rows are pages of their own. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.col(text_column).cast("string").alias("text"))
    frequent = stored(boilerplate_lines(texts, max_ratio, min_pages), "boilerplate")
    entries = frequent.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    lines = F.split("text", "\n")
    kept = F.when(F.col("lines").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("lines", _key(x))))
    rows = join_stored(texts, frequent, "host", "left", entries=entries).select("id", lines.alias("all"), kept.alias("kept"))
    return rows.select(F.col("id").alias(id_column), F.array_join("kept", "\n").alias("text"),
                       F.coalesce(F.size("all") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The `documents` table without the lines that its sources repeat on many pages."""
    return drop_site_lines(read_table(spark, tables, "documents"))
