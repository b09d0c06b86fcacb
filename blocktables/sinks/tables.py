"""Typed per-event-type tables in the session catalog, partitioned by Date.

Each event type gets a Parquet table: the seven envelope columns, then one
column per registry field, named by its safe column name and typed by its
Spark type. A table is created when missing; new registry columns are added
to existing tables, whose columns keep their types. Loading a day replaces
that day's partition in every event table, also where the day has no rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.functions.names import table_name_py
from blocktables.functions.payload import field_value
from blocktables.functions.types import convert_exact

ENVELOPE_DDL = [("Date", "date"), ("Timestamp", "bigint"), ("BlockID", "string"), ("TxID", "string"),
                ("Proposer", "string"), ("Payer", "string"), ("Authorizer", "string")]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_columns(registry_rows: list[dict]) -> list[tuple[str, str, str]]:
    """(field_name, column name, spark type) in pos order; names unique ignoring case (`_2`, `_3`, ...)."""
    taken = {c.lower() for c, _ in ENVELOPE_DDL}
    out = []
    for r in sorted(registry_rows, key=lambda r: (r["pos"], r["field_name"])):
        name = r["column_name"]
        k = 2
        while name.lower() in taken:
            name = f"{r['column_name']}_{k}"
            k += 1
        taken.add(name.lower())
        out.append((r["field_name"], name, r["spark_type"]))
    return out


def ensure_table(spark: SparkSession, database: str, table: str, columns: list[tuple[str, str, str]],
                 location: str) -> list[str]:
    """Create the table if missing and add missing columns; returns its data column order."""
    full = f"{_q(database)}.{_q(table)}"
    if not spark.catalog.tableExists(table, database):
        cols = ", ".join(f"{_q(n)} {t}" for n, t in ENVELOPE_DDL + [(c, t) for _, c, t in columns])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet PARTITIONED BY (`Date`) "
                  f"LOCATION '{location}'")
    existing = {f.name.lower() for f in spark.table(full).schema.fields}
    missing = [(c, t) for _, c, t in columns if c.lower() not in existing]
    if missing:
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS (" + ", ".join(f"{_q(c)} {t}" for c, t in missing) + ")")
    return [f.name for f in spark.table(full).schema.fields]


def typed_rows(flat: DataFrame, columns: list[tuple[str, str, str]], existing_types: dict[str, str]) -> DataFrame:
    """Envelope plus typed field columns of flattened rows of one type."""
    env = [F.col("date").alias("Date"), F.col("unix_time").alias("Timestamp"), F.col("block_id").alias("BlockID"),
           F.col("tx_id").alias("TxID"), F.col("proposer").alias("Proposer"), F.col("payer").alias("Payer"),
           F.nullif(F.col("authorizers"), F.lit("")).alias("Authorizer")]
    fields = []
    for field_name, col_name, stype in columns:
        text = field_value(F.col("fields"), field_name)
        fields.append(convert_exact(text, existing_types.get(col_name.lower(), stype)).alias(col_name))
    return flat.select(*env, *fields)


def types_by_table(event_types) -> dict[str, list[str]]:
    """Event types by the lower-case name of their table."""
    found: dict[str, list[str]] = {}
    for event_type in sorted(event_types):
        found.setdefault(table_name_py(event_type).lower(), []).append(event_type)
    return found


def event_tables(spark: SparkSession, database: str) -> list[str]:
    """The tables of a database, by name."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def load_event_tables(loaded_flat: DataFrame, registry: DataFrame, database: str, location: str,
                      days: list[str], parallelism: int = 8) -> DataFrame:
    """Load loaded events into their typed tables and report (table_name, date, n_rows, n_values).

    The partitions of `days` are replaced in every event table, also where a
    day has no rows; rows of other days are left out. Nothing is written if two
    event types would share a table, as the catalog ignores case.
    `loaded_flat` should read from materialised flattened output partitioned
    by event type, so each table's insert reads only its type. Types load
    concurrently on `parallelism` threads, one Spark job each.
    """
    spark = loaded_flat.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION '{location}/_db'")
    reg_rows = [r.asDict() for r in registry.collect()]
    by_type: dict[str, list[dict]] = {}
    for r in reg_rows:
        by_type.setdefault(r["event_type"], []).append(r)
    shared = [names for names in types_by_table(by_type).values() if len(names) > 1]
    if shared:
        raise ValueError(f"event types that would share a table: {shared}")
    rows = loaded_flat.where(F.col("date").cast("string").isin(days))

    def load(event_type: str) -> None:
        table = table_name_py(event_type)
        columns = table_columns(by_type[event_type])
        order = ensure_table(spark, database, table, columns, f"{location}/{table}")
        schema = {f.name.lower(): f.dataType.simpleString() for f in spark.table(f"{_q(database)}.{_q(table)}").schema}
        typed = typed_rows(rows.where(F.col("event_type") == F.lit(event_type)), columns, schema)
        have = {c.lower() for c in typed.columns}
        out = typed.select(*[F.col(c) if c.lower() in have else F.lit(None).cast(schema[c.lower()]).alias(c)
                             for c in order])
        target = f"{_q(database)}.{_q(table)}"
        out.write.mode("overwrite").insertInto(target)
        filled = {str(r["Date"]) for r in out.select("Date").distinct().collect()}
        held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {target}").collect()}
        for day in (set(days) & held) - filled:
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION (`Date` = DATE'{day}')")

    def clear(table: str) -> None:
        """Drop the days from the table of a type that no longer occurs."""
        held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_q(database)}.{_q(table)}").collect()}
        for day in set(days) & held:
            spark.sql(f"ALTER TABLE {_q(database)}.{_q(table)} DROP IF EXISTS PARTITION (`Date` = DATE'{day}')")

    # Inserts follow the session's mode, whatever their own options say.
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(load, sorted(by_type)))
            current = {table_name_py(t).lower() for t in by_type}
            list(pool.map(clear, [t for t in event_tables(spark, database) if t.lower() not in current]))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)

    counted = rows.select(
        F.replace(F.col("event_type"), F.lit("."), F.lit("_")).alias("table_name"), "date",
        F.size(F.filter("fields", lambda f: f["value"].isNotNull())).alias("nv"))
    return counted.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("nv").cast("bigint").alias("n_values"))
