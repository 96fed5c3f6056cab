"""Table loading shared by the jobs: declared schemas, one row per event id, current runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from quarry.functions.keys import json_key
from quarry.operators.frames import latest_per_key
from quarry.session import use_utc

CENSUS_SCHEMA = StructType([
    StructField("school_id", LongType()),
    StructField("nome", StringType()),
    StructField("bairro_zona", StringType()),
    StructField("fundamental_qtd", DoubleType()),
    StructField("infantil_qtd", DoubleType()),
    StructField("professores_qtd", DoubleType()),
    StructField("auxiliares_qtd", DoubleType()),
    StructField("modalidade_fund", BooleanType()),
    StructField("modalidade_inf", BooleanType()),
])

EVENT_LOG_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("run_id", StringType()),
    StructField("event", StringType()),
    StructField("event_type", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("step_key", StringType()),
    StructField("asset_key", StringType()),
    StructField("partition", StringType()),
])

RUN_UPDATES_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("run_id", StringType()),
    StructField("job_name", StringType()),
    StructField("status", StringType()),
    StructField("partition", StringType()),
    StructField("partition_set", StringType()),
    StructField("create_timestamp", TimestampNTZType()),
    StructField("update_timestamp", TimestampNTZType()),
    StructField("start_time", DoubleType()),
    StructField("end_time", DoubleType()),
    StructField("parent_run_id", StringType()),
    StructField("root_run_id", StringType()),
])

JOB_TICKS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("instigator_name", StringType()),
    StructField("instigator_type", StringType()),
    StructField("status", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("run_ids", ArrayType(StringType())),
    StructField("run_keys", ArrayType(StringType())),
    StructField("cursor", StringType()),
    StructField("skip_reason", StringType()),
    StructField("error", StringType()),
])

SCHEMAS = {
    "school_census": CENSUS_SCHEMA,
    "event_logs": EVENT_LOG_SCHEMA,
    "run_updates": RUN_UPDATES_SCHEMA,
    "job_ticks": JOB_TICKS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; tables with a declared schema are read with it, never inferred."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table with the columns and types that its files have, for checks of the table itself."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "school_census")


EVENT_COLUMNS = ["id", "run_id", "event_type", "timestamp", "step_key", "asset_key", "partition"]


def events_once(spark: SparkSession, tables_dir: str, normalize: bool = True, where=None,
                columns: list[str] | None = None) -> DataFrame:
    """The event log with one row per id and, by default, the dataset key in canonical JSON form.

    Copies of an id are identical rows, so a filter applied before deduplication selects the same
    events and reaches the Parquet scan, and ``distinct`` on the needed columns deduplicates with
    a hash aggregation (partial before the shuffle). The large ``event`` body is left out unless
    asked for.
    """
    ev = read(spark, tables_dir, "event_logs")
    if where is not None:
        ev = ev.where(where)
    ev = ev.select(*(columns or EVENT_COLUMNS)).distinct()
    if normalize and "asset_key" in ev.columns:
        ev = ev.withColumn("asset_key", json_key("asset_key"))
    return ev


def current_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ``run_updates`` row per run (rows equal in run and update time are copies)."""
    return latest_per_key(read(spark, tables_dir, "run_updates"), ["run_id"], "update_timestamp")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "asset_keys")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage edges, each listed once."""
    return read(spark, tables_dir, "asset_deps").dropDuplicates(["parent_key", "child_key"])


def materializations(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Dataset writes, one row per id, canonical keys (optionally only some columns besides id)."""
    cols = ["id", *[c for c in columns if c != "id"]] if columns else None
    return events_once(spark, tables_dir, where=F.col("event_type") == "ASSET_MATERIALIZATION", columns=cols)


def visible(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Hide events at or before their dataset's wipe time (null timestamps stay visible).

    The catalog has one row per dataset, far smaller than the log; the join is left to adaptive
    execution, which broadcasts it when its measured size allows.
    """
    wipes = assets.select("asset_key", "wipe_timestamp").where(F.col("wipe_timestamp").isNotNull())
    joined = events.join(wipes, "asset_key", "left")
    keep = (F.col("wipe_timestamp").isNull() | F.col("timestamp").isNull()
            | (F.col("timestamp") > F.col("wipe_timestamp")))
    return joined.where(keep).drop("wipe_timestamp")
