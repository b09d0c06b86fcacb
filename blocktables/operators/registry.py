"""The schema registry: one resolved column per event type and field name.

Each event type's table schema is discovered from its payloads. The registry is
an aggregate over flattened rows, so it is computed with map-side partial
aggregation and never depends on row order or partitioning:

* type_tag: among events carrying the name with a tag other than "None", the
  tag of the earliest by unix_time (ties to the smallest tag), else "None";
* pos: 1-based rank of (lowest index the name occupies in any event, name);
* ddl_type / spark_type from the type map; column_name avoids envelope names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.functions import names as N
from blocktables.functions.time import day_of_log_file
from blocktables.functions.types import ddl_type, safe_column_name, spark_type
from blocktables.operators.common import checkpointed
from blocktables.operators.flatten import merged_field_rows

REGISTRY_COLUMNS = ["event_type", "field_name", "pos", "column_name", "type_tag", "ddl_type", "spark_type"]


def field_stats(flat: DataFrame, *by: str) -> DataFrame:
    """Per event type and field (and `by`) what its column is resolved from: the least index and the earliest known tag."""
    rows = merged_field_rows(flat, *by)
    known = F.when(F.col("tag") != F.lit("None"), F.struct(
        F.col("unix_time").isNull().alias("no_time"), F.col("unix_time").alias("t"), F.col("tag").alias("tag")))
    return rows.groupBy(*by, "event_type", "field_name").agg(
        F.min("idx").alias("first_idx"),
        F.min(known).alias("earliest"),
    )


def resolve_columns(stats: DataFrame, *order: str) -> DataFrame:
    """The registry rows that field statistics give, with `order` ranked before a field's index."""
    pos = F.row_number().over(Window.partitionBy("event_type").orderBy(*order, "first_idx", "field_name"))
    tag = F.coalesce(F.col("earliest.tag"), F.lit("None"))
    return stats.select(
        "event_type", "field_name", pos.cast("int").alias("pos"),
        safe_column_name(F.col("field_name")).alias("column_name"),
        tag.alias("type_tag"), ddl_type(tag).alias("ddl_type"), spark_type(tag).alias("spark_type"), *order,
    )


def merge_field_stats(stats: DataFrame) -> DataFrame:
    """Fold statistics of several parts of a log into those of all; the order of the parts makes no difference."""
    return stats.groupBy("event_type", "field_name").agg(F.min("first_idx").alias("first_idx"), F.min("earliest").alias("earliest"))


def infer_event_schemas(flat: DataFrame) -> DataFrame:
    """Registry rows (event_type, field_name, pos, column_name, type_tag, ddl_type, spark_type)."""
    return resolve_columns(field_stats(flat))


def daily_field_stats(flat: DataFrame) -> DataFrame:
    """The field statistics of each day file on its own, with its `day`."""
    return field_stats(flat.withColumn("day", day_of_log_file(F.col("log_file"))), "day")


def registry_by_day(daily_stats: DataFrame) -> DataFrame:
    """The registry as it grows day by day, with the `day` that added each entry.

    An entry is typed from the first day that has its name, and placed after all entries of earlier days. Later days
    never change it, so the table's columns stay as they are. That equals merging one day after the other, in one pass.
    """
    first = daily_stats.groupBy("event_type", "field_name").agg(F.min_by(F.struct("day", "first_idx", "earliest"), "day").alias("f"))
    return resolve_columns(first.select("event_type", "field_name", "f.*"), "day")


def distinct_signatures(flat: DataFrame) -> DataFrame:
    """Distinct (event_type, signature) with first_seen and n_rows; signature = "name:type,...".

    Rows are first reduced to (event_type, signature) map-side, so a hot event
    type never gathers in one task.
    """
    sig = F.array_join(F.transform("fields", lambda f: F.concat_ws(":", f["name"], f["type"])), ",")
    return flat.select("event_type", "unix_time", sig.alias("signature")).groupBy("event_type", "signature").agg(
        F.min("unix_time").alias("first_seen"), F.count(F.lit(1)).alias("n_rows"))


def build_create_table_ddl(registry: DataFrame, database: str = "test") -> DataFrame:
    """One `create table if not exists` statement per event type, fields in registry order."""
    cols = registry.groupBy("event_type").agg(
        F.array_sort(F.collect_list(F.struct("pos", "column_name", "ddl_type"))).alias("cols"))
    field_sql = F.array_join(
        F.transform("cols", lambda c: F.concat(F.lit('  "'), c["column_name"], F.lit('"  '), c["ddl_type"])), ",")
    head = (
        ' ( "Date" DATE NOT NULL, "Timestamp" INT4 NOT NULL, "BlockID" VARCHAR(128) NOT NULL, '
        '"TxID" TEXT NOT NULL, "Proposer" CHAR(16) NOT NULL, "Payer" CHAR(16) NOT NULL, "Authorizer" TEXT ,'
    )
    tname = N.table_name(F.col("event_type"))
    ddl = F.concat(F.lit(f"create table if not exists {database}."), tname, F.lit(head), field_sql, F.lit(" );"))
    return cols.select("event_type", tname.alias("table_name"), ddl.alias("ddl"))


def event_type_names(raw: DataFrame) -> DataFrame:
    """Table, dataset and export names per distinct event type, flagging dataset-name collisions."""
    types = raw.select("event_type").where(F.col("event_type").isNotNull()).distinct()
    named = types.select(
        "event_type", N.table_name(F.col("event_type")).alias("table_name"),
        N.dataset_name(F.col("event_type")).alias("dataset_name"),
        N.export_name(F.col("event_type")).alias("export_name"),
    )
    w = Window.partitionBy("dataset_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def dataset_manifest_by_file(flat: DataFrame, schema_name: str = "test") -> DataFrame:
    """The event tables' rows and date span, for each day file on its own."""
    agg = flat.groupBy("log_file", "event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return agg.select(
        "log_file", "event_type", F.lit(schema_name).alias("schema_name"),
        N.table_name(F.col("event_type")).alias("table_name"),
        N.dataset_name(F.col("event_type")).alias("dataset_name"),
        "n_rows", "first_date", "last_date",
    )


def merge_manifests(by_file: DataFrame) -> DataFrame:
    return by_file.groupBy("event_type", "schema_name", "table_name", "dataset_name").agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def dataset_manifest(flat: DataFrame, schema_name: str = "test") -> DataFrame:
    """Event tables to publish: one row per event type with row count and date span."""
    return merge_manifests(dataset_manifest_by_file(flat, schema_name))


def shared_dataset_names(manifest: DataFrame) -> DataFrame:
    """The dataset names that more than one event type has, with these types and their rows."""
    return manifest.groupBy("dataset_name").agg(
        F.array_sort(F.collect_list("event_type")).alias("event_types"), F.sum("n_rows").alias("n_rows")).where(F.size("event_types") > 1)


def publish_datasets(flat: DataFrame, path: str, schema_name: str = "test") -> DataFrame:
    """Write the manifest of the event tables to `path`, unless some types share a dataset name; returns those names.

    With a single shared name nothing is written, as one type's rows would hide the other's.
    """
    manifest = checkpointed(dataset_manifest(flat, schema_name))
    shared = shared_dataset_names(manifest)
    if shared.isEmpty():
        manifest.write.mode("overwrite").parquet(path)
    return shared


def registry_columns(registry: DataFrame, event_type: str) -> list[dict]:
    """The registry rows of one event type, in pos order, as plain dicts (metadata only)."""
    rows = registry.where(F.col("event_type") == F.lit(event_type)).orderBy("pos").collect()
    return [r.asDict() for r in rows]
