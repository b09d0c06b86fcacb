"""Input tables and session helpers.

The four inputs live as Parquet tables under one folder: `block_headers`,
`block_objects`, `block_transactions` and `raw_event_log`. Jobs take that
folder as an argument.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BLOCK_HEADERS = "block_headers"
BLOCK_OBJECTS = "block_objects"
BLOCK_TRANSACTIONS = "block_transactions"
RAW_EVENT_LOG = "raw_event_log"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def raw_event_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_EVENT_LOG)


def block_headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BLOCK_HEADERS)


def block_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BLOCK_OBJECTS)


def block_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BLOCK_TRANSACTIONS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (`spark.checkpoint.dir` or the context's checkpoint
    directory). Where neither is set, a local run gets a fresh folder, which is
    registered as the checkpoint directory; a cluster has no folder to fall
    back on that all its machines share, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="blocktables-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
