"""Table-maintenance jobs: catalog setup, partition-slice writes, deletes, updates, upserts,
versioned history, SQL models and SQL data tests."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables as T
from quarry.plans.common import events_once, read
from quarry.session import work_dir


def scratch_schema(spark: SparkSession, label: str) -> str:
    """A new schema whose tables live in a fresh folder under the shared folder."""
    name = f"quarry_{label}_{uuid.uuid4().hex[:8]}"
    T.create_schema(spark, name, work_dir(spark, label))
    return name


def catalog_table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a schema and a catalog table twice (idempotent), load the catalog, check existence,
    then drop the schema with a cascade; returns one row per step."""
    assets = read(spark, tables_dir, "asset_keys")
    schema = scratch_schema(spark, "setup")
    table = f"{schema}.asset_catalog"
    cols = {f.name: f.dataType.simpleString() for f in assets.schema.fields}
    steps = []
    T.create_schema(spark, schema)
    T.create_table(spark, table, cols)
    T.create_table(spark, table, cols)
    T.insert_rows(spark, table, assets)
    n = spark.table(table).count()
    steps.append(("create_table", table, T.table_exists(spark, table), n))
    T.create_view(spark, f"{schema}.sources", f"SELECT * FROM {table} WHERE is_source")
    steps.append(("create_view", f"{schema}.sources", T.table_exists(spark, f"{schema}.sources"),
                  spark.table(f"{schema}.sources").count()))
    T.truncate_table(spark, table)
    steps.append(("truncate_table", table, T.table_exists(spark, table), spark.table(table).count()))
    T.drop_view(spark, f"{schema}.sources")
    T.drop_table(spark, table)
    T.drop_table(spark, table)
    steps.append(("drop_table", table, T.table_exists(spark, table), None))
    T.create_table(spark, table, cols)
    T.drop_schema(spark, schema)
    steps.append(("drop_schema", schema, T.schema_exists(spark, schema), None))
    steps.append(("table_after_cascade", table, T.table_exists(spark, table), None))
    return spark.createDataFrame(steps, "step string, object string, exists boolean, n_rows bigint")


def daily_activity(events: DataFrame) -> DataFrame:
    """Dataset writes per UTC day: writes, distinct runs and distinct partitions."""
    writes = events.where((F.col("event_type") == "ASSET_MATERIALIZATION") & F.col("timestamp").isNotNull())
    return writes.groupBy(F.to_date("timestamp").alias("day"), "asset_key").agg(
        F.count(F.lit(1)).alias("n_writes"), F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("partition").alias("n_partitions"))


def write_daily_activity(spark: SparkSession, events: DataFrame, table: str, days: list) -> None:
    """Recompute the chosen days and replace exactly those days of the target table."""
    start, end = min(days), max(days)
    window = events.where((F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("timestamp") < F.date_add(F.lit(end), 1).cast("timestamp_ntz")))
    rows = daily_activity(window).where(F.col("day").isin(days))
    schema = table.rsplit(".", 1)[0]
    if not T.schema_exists(spark, schema):
        T.create_schema(spark, schema)
    T.replace_slices(spark, table, rows.select("asset_key", "n_writes", "n_runs", "n_partitions", "day"), "day", days)


def daily_activity_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily activity in batches of days, out of order, rerunning one batch and including a
    day without data, then return the table."""
    events = events_once(spark, tables_dir, where=(F.col("event_type") == "ASSET_MATERIALIZATION")
                         & F.col("timestamp").isNotNull())
    bounds = events.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    day_list = [r[0] for r in events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("d")).distinct().orderBy("d").collect()]
    table = f"{scratch_schema(spark, 'activity')}.daily_activity"
    third = max(len(day_list) // 3, 1)
    batches = [day_list[third:2 * third], day_list[2 * third:], day_list[:third], day_list[:third]]
    empty_day = bounds[1].fromordinal(bounds[1].toordinal() + 1)
    batches.append([empty_day])
    for b in batches:
        if b:
            write_daily_activity(spark, events, table, b)
    return spark.table(table).select("day", "asset_key", "n_writes", "n_runs", "n_partitions")


def tick_retention_purge(spark: SparkSession, tables_dir: str, before: datetime = datetime(2024, 3, 1),
                         statuses: tuple[str, ...] = ("SKIPPED", "SUCCESS")) -> DataFrame:
    """Delete ticks older than the cutoff whose status is in the set; return what remains."""
    table = f"{scratch_schema(spark, 'ticks')}.job_ticks"
    read(spark, tables_dir, "job_ticks").write.saveAsTable(table)
    cond = (F.col("timestamp") < F.lit(before).cast("timestamp_ntz")) & F.col("status").isin(list(statuses))
    T.delete_where(spark, table, cond)
    return spark.table(table).select("id", "instigator_name", "status", "timestamp")


def dynamic_partition_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from the stored registry of dynamic partitions the keys that no event has used."""
    table = f"{scratch_schema(spark, 'registry')}.dynamic_partitions"
    read(spark, tables_dir, "dynamic_partitions").select("partitions_def_name", "partition", "create_timestamp").write.saveAsTable(table)
    used = read(spark, tables_dir, "event_logs").where(F.col("partition").isNotNull()).select("partition").distinct()
    unused = spark.table(table).join(used, "partition", "left_anti")
    T.remove_keys(spark, table, unused, ["partitions_def_name", "partition"])
    return spark.table(table)


DYNAMIC_PARTITION_CLEANUP_SQL = """
SELECT partitions_def_name, partition, create_timestamp FROM dynamic_partitions
WHERE partition IN (SELECT partition FROM event_logs WHERE partition IS NOT NULL)
"""


def run_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the runs feed in place, setting CANCELING rows to CANCELED."""
    table = f"{scratch_schema(spark, 'runs')}.run_updates"
    read(spark, tables_dir, "run_updates").write.saveAsTable(table)
    T.update_where(spark, table, {"status": "CANCELING"}, {"status": "CANCELED"})
    return spark.table(table).select("run_id", "status", "update_timestamp")


def run_table_upsert(spark: SparkSession, tables_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge the runs change feed into a current-runs table in batches (replaying the last one),
    keeping the distinct change rows in a history table."""
    feed = read(spark, tables_dir, "run_updates")
    schema = scratch_schema(spark, "upsert")
    current, hist = f"{schema}.runs", f"{schema}.run_history"
    parts = feed.withColumn("_b", F.pmod(F.xxhash64("run_id", "update_timestamp"), F.lit(n_batches)))
    batches = [parts.where(F.col("_b") == i).drop("_b") for i in reversed(range(n_batches))]
    for b in batches + batches[-1:]:
        T.upsert_latest(spark, current, hist, b, ["run_id"], "update_timestamp", parts=8)
    return spark.table(current).drop(T.KEY_PART)


#: When the second snapshot of the runs is taken.
SNAPSHOT_AT = "2024-03-01 00:00:00"


def run_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of run states: a snapshot table that each later part of the feed updates by
    closing open versions and inserting new ones."""
    feed = read(spark, tables_dir, "run_updates")
    table = f"{scratch_schema(spark, 'scd2')}.run_snapshots"
    updated, taken = F.col("update_timestamp"), F.lit(SNAPSHOT_AT).cast("timestamp_ntz")
    for part in (updated.isNull() | (updated < taken), updated >= taken):
        T.scd2_apply(spark, table, feed.where(part), "run_id", "update_timestamp", ["status", "start_time", "end_time"], parts=8)
    return spark.table(table).select("run_id", "status", "start_time", "end_time", "valid_from", "valid_to", "is_current")


def orphan_tag_sql_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL data test: run tags of unknown runs and asset tags of unknown events must not exist."""
    for name in ("run_tags", "run_updates", "asset_event_tags", "event_logs"):
        read(spark, tables_dir, name).createOrReplaceTempView(f"_quarry_{name}")
    rows, passed = T.data_test(spark, ORPHAN_TAGS_TEST.format(p="_quarry_"))
    verdict = spark.createDataFrame([("verdict", "pass" if passed else "fail")], "kind string, ref string")
    return rows.unionByName(verdict)


ORPHAN_TAGS_TEST = """
SELECT 'run_tag' AS kind, t.run_id AS ref FROM {p}run_tags t
WHERE NOT EXISTS (SELECT 1 FROM {p}run_updates r WHERE r.run_id = t.run_id)
UNION ALL
SELECT 'asset_tag' AS kind, CAST(a.event_id AS STRING) AS ref FROM {p}asset_event_tags a
WHERE NOT EXISTS (SELECT 1 FROM {p}event_logs e WHERE e.id = a.event_id)
"""

ORPHAN_TAG_SQL_TEST_SQL = """
WITH t AS (
  SELECT 'run_tag' AS kind, t.run_id AS ref FROM run_tags t
  WHERE NOT EXISTS (SELECT 1 FROM run_updates r WHERE r.run_id = t.run_id)
  UNION ALL
  SELECT 'asset_tag', CAST(a.event_id AS VARCHAR) FROM asset_event_tags a
  WHERE NOT EXISTS (SELECT 1 FROM event_logs e WHERE e.id = a.event_id))
SELECT * FROM t
UNION ALL SELECT 'verdict', CASE WHEN (SELECT count(*) FROM t) = 0 THEN 'pass' ELSE 'fail' END
"""

SQL_MODELS = {
    "stg_current_runs": """
        SELECT run_id, job_name, status, create_timestamp, start_time, end_time FROM (
          SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_timestamp DESC) AS rn
          FROM _quarry_run_updates) WHERE rn = 1""",
    "stg_run_owners": """
        SELECT run_id, lower(trim(max(value))) AS owner FROM _quarry_run_tags
        WHERE key = 'owner' GROUP BY run_id""",
    "run_outcomes": """
        SELECT r.run_id, r.job_name, r.status, o.owner, r.end_time - r.start_time AS duration_s
        FROM stg_current_runs r LEFT JOIN stg_run_owners o ON o.run_id = r.run_id""",
    "owner_job_summary": """
        SELECT owner, job_name, count(*) AS n_runs, count_if(status = 'FAILURE') AS n_failed,
               avg(duration_s) AS mean_duration_s
        FROM run_outcomes GROUP BY owner, job_name""",
}
SQL_MODEL_DEPS = {
    "owner_job_summary": ["run_outcomes"],
    "run_outcomes": ["stg_current_runs", "stg_run_owners"],
}
SQL_MODEL_TESTS = {
    "unique_run_outcomes": "SELECT run_id FROM run_outcomes GROUP BY run_id HAVING count(*) > 1",
    "summary_counts_match": """
        SELECT 1 FROM (SELECT sum(n_runs) AS a FROM owner_job_summary) s, (SELECT count(*) AS b FROM run_outcomes) o
        WHERE s.a <> o.b""",
}


def sql_model_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run SQL models in dependency order (the last one stored as a table), then their SQL data
    tests; returns the final model with each test's verdict."""
    for name in ("run_updates", "run_tags"):
        read(spark, tables_dir, name).createOrReplaceTempView(f"_quarry_{name}")
    schema = scratch_schema(spark, "models")
    T.run_models(spark, SQL_MODELS, SQL_MODEL_DEPS, {"owner_job_summary": f"{schema}.owner_job_summary"})
    verdicts = []
    for test, q in SQL_MODEL_TESTS.items():
        verdicts.append((test, T.data_test(spark, q)[1]))
    tests = spark.createDataFrame(verdicts, "test string, passed boolean").agg(
        F.bool_and("passed").alias("tests_passed"))
    return spark.table(f"{schema}.owner_job_summary").crossJoin(tests)


def warehouse_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append run tags to a warehouse table whose column names are upper case, then read them back
    with lower-case names."""
    from quarry.sources.sinks import read_warehouse, warehouse_append as append
    table = f"{scratch_schema(spark, 'warehouse')}.RUN_TAGS"
    tags = read(spark, tables_dir, "run_tags")
    append(spark, tags, table)
    return read_warehouse(spark, table)


RUN_HISTORY_SCD2_SQL = """
WITH r AS (SELECT DISTINCT run_id, update_timestamp, status, start_time, end_time FROM run_updates),
m AS (
  SELECT *, row_number() OVER w = 1
            OR NOT (lag(status) OVER w IS NOT DISTINCT FROM status
                    AND lag(start_time) OVER w IS NOT DISTINCT FROM start_time
                    AND lag(end_time) OVER w IS NOT DISTINCT FROM end_time) AS opens
  FROM r WINDOW w AS (PARTITION BY run_id ORDER BY update_timestamp)),
v AS (SELECT run_id, status, start_time, end_time, update_timestamp AS valid_from FROM m WHERE opens)
SELECT run_id, status, start_time, end_time, valid_from,
       lead(valid_from) OVER (PARTITION BY run_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY run_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

RUN_TABLE_UPSERT_SQL = """
SELECT id, run_id, job_name, status, partition, partition_set, create_timestamp, update_timestamp,
       start_time, end_time, parent_run_id, root_run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_timestamp DESC) AS rn FROM run_updates) WHERE rn = 1
"""

RUN_STATUS_UPDATE_SQL = """
SELECT run_id, CASE WHEN status = 'CANCELING' THEN 'CANCELED' ELSE status END AS status, update_timestamp FROM run_updates
"""

TICK_RETENTION_PURGE_SQL = """
SELECT id, instigator_name, status, timestamp FROM job_ticks
WHERE NOT coalesce(timestamp < TIMESTAMP '2024-03-01 00:00:00' AND status IN ('SKIPPED', 'SUCCESS'), false)
"""

_DAILY_SQL = r"""
WITH e AS (SELECT DISTINCT ON (id) * FROM event_logs WHERE event_type = 'ASSET_MATERIALIZATION' AND timestamp IS NOT NULL),
n AS (SELECT *, CASE WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                     THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
                     ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
                END AS k FROM e)
SELECT CAST(timestamp AS DATE) AS day, k AS asset_key, count(*) AS n_writes, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT partition) AS n_partitions
FROM n GROUP BY 1, 2
"""

DAILY_ACTIVITY_WRITE_SQL = _DAILY_SQL
