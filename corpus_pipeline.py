"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocktables.llm.decontamination import clean_documents
from blocktables.llm.exact_dedup import distinct_documents
from blocktables.llm.jaccard_join import keep_one_of_each
from blocktables.llm.packing import pack_documents, read_tokenizer
from blocktables.llm.quality_resampling import good_labels, keep_good
from blocktables.llm.storage import stored
from blocktables.tables import read_table


def choose_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled good."""
    return keep_good(docs, good_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("choose good documents", choose_good),
    ("drop copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
