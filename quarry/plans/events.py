"""Jobs over the event log: per-run and per-step statistics, latest writes, partition states."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.keys import json_key, key_parts
from quarry.operators import frames, history
from quarry.plans.common import catalog, current_runs, events_once, materializations, read, visible


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step outcomes, writes, expectations and lifecycle times of every run."""
    return history.run_stats(events_once(spark, tables_dir, normalize=False))


def step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, final status and attempts of every step of every run."""
    steps = F.col("run_id").isNotNull() & F.col("step_key").isNotNull()
    return history.step_stats(events_once(spark, tables_dir, normalize=False, where=steps))


def step_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time intervals of every step attempt."""
    marks = F.col("event_type").isin(*history.ATTEMPT_OPEN_TYPES, *history.ATTEMPT_CLOSE_TYPES)
    return history.step_attempts(events_once(spark, tables_dir, normalize=False, where=marks))


def longest_steps_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest step executions over all runs (rank 1 is the longest)."""
    ends = F.col("event_type").isin("STEP_START", *history.STEP_END_TYPES)
    durations = history.step_durations(events_once(spark, tables_dir, normalize=False, where=ends))
    order = [F.col("duration_s").desc(), F.col("run_id").asc(), F.col("step_key").asc()]
    top = frames.top_k(durations, order, k)
    # At most k rows remain, so numbering them in one task is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "run_id", "step_key", "duration_s")


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC day and event type."""
    return history.daily_counts(events_once(spark, tables_dir, normalize=False))


def latest_materializations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest visible write of every dataset."""
    writes = visible(materializations(spark, tables_dir), catalog(spark, tables_dir))
    out = history.latest_per_group(writes, ["asset_key"], ["id", "run_id", "partition", "timestamp"])
    return out.select("asset_key", F.col("id").alias("event_id"), "run_id", "partition", "timestamp")


def step_marker_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spans inside steps, such as worker start-up, from their latest marks."""
    return history.marker_spans(read(spark, tables_dir, "step_markers"))


STEP_MARKER_SPANS_SQL = """
WITH m AS (SELECT run_id, step_key, marker,
                  arg_max({'t': timestamp}, id) FILTER (WHERE edge = 'START') AS s,
                  arg_max({'t': timestamp}, id) FILTER (WHERE edge = 'END') AS e
           FROM step_markers WHERE step_key IS NOT NULL GROUP BY ALL)
SELECT run_id, step_key, marker, s.t AS start_time, e.t AS end_time, (epoch_us(e.t) - epoch_us(s.t)) / 1e6 AS duration_s FROM m
"""


def failure_causes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which errors make steps fail, per job and step."""
    failures = events_once(spark, tables_dir, normalize=False, where=F.col("event_type") == "STEP_FAILURE",
                           columns=["id", "run_id", "step_key", "timestamp", "event"])
    return history.failure_causes(failures, current_runs(spark, tables_dir).select("run_id", "job_name"))


FAILURE_CAUSES_REPORT_SQL = r"""
WITH f AS (SELECT DISTINCT id, run_id, step_key, timestamp, event FROM event_logs WHERE event_type = 'STEP_FAILURE'),
l AS (SELECT *, list_filter(string_split(json_extract_string(event, '$.message'), chr(10)), lambda x: regexp_matches(x, '\S')) AS lines FROM f),
j AS (SELECT run_id, arg_max(job_name, update_timestamp) AS job_name FROM run_updates GROUP BY run_id)
SELECT job_name, step_key, trim(string_split(lines[-1], ':')[1]) AS error_class, count(*) AS n_failures,
       count(DISTINCT l.run_id) AS n_runs, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM l LEFT JOIN j ON j.run_id = l.run_id GROUP BY 1, 2, 3
"""


def latest_materialization_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest visible write of every dataset partition."""
    writes = visible(materializations(spark, tables_dir), catalog(spark, tables_dir))
    out = history.latest_per_group(writes, ["asset_key", "partition"], ["id", "run_id", "timestamp"])
    return out.select("asset_key", "partition", F.col("id").alias("event_id"), "run_id", "timestamp")


def materialization_counts(spark: SparkSession, tables_dir: str, after_cursor: int | None = None) -> DataFrame:
    """Writes per dataset and partition after a cursor, with the newest event id."""
    return history.partition_counts(materializations(spark, tables_dir), after_cursor)


def asset_run_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each dataset, the runs that wrote it, newest first."""
    return history.run_ids_by_dataset(materializations(spark, tables_dir))


def event_history_filter(spark: SparkSession, tables_dir: str, after_cursor: int | None = None,
                         after_timestamp: datetime = datetime(2024, 2, 1),
                         before_timestamp: datetime = datetime(2024, 3, 1)) -> DataFrame:
    """Visible dataset writes after a cursor and strictly inside a time range, by id.

    Without an explicit cursor, the cursor is the greatest id recorded before 2024-02-10, as a
    consumer that had processed the log up to then would hold.
    """
    bounds = (F.col("event_type") == "ASSET_MATERIALIZATION") & (
        F.col("timestamp") > F.lit(after_timestamp).cast("timestamp_ntz")) & (
        F.col("timestamp") < F.lit(before_timestamp).cast("timestamp_ntz"))
    ev = events_once(spark, tables_dir, where=bounds)
    out = history.filter_history(ev, event_type="ASSET_MATERIALIZATION", after_cursor=after_cursor,
                                 after_timestamp=after_timestamp, before_timestamp=before_timestamp)
    if after_cursor is None:
        raw = read(spark, tables_dir, "event_logs")
        cur = raw.where(F.col("timestamp") < F.lit(datetime(2024, 2, 10)).cast("timestamp_ntz")).agg(
            F.max("id").alias("_cursor"))
        out = out.crossJoin(F.broadcast(cur)).where(F.col("id") > F.col("_cursor")).drop("_cursor")
    out = visible(out, catalog(spark, tables_dir))
    return out.select("id", "run_id", "asset_key", "partition", "timestamp").orderBy("id")


def asset_key_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored dataset keys parsed into parts, slash form and canonical JSON."""
    keys = read(spark, tables_dir, "event_logs").select("asset_key").where(F.col("asset_key").isNotNull()).distinct()
    parts = key_parts("asset_key")
    return keys.select("asset_key", parts.alias("parts"), F.array_join(parts, "/").alias("user_key"),
                       F.to_json(parts).alias("json_key"))


def events_with_asset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset writes enriched with their catalog group and partitioning (unknown keys dropped)."""
    writes = materializations(spark, tables_dir).select("id", "asset_key", "partition", "timestamp")
    cat = catalog(spark, tables_dir).select("asset_key", "group_name", "partitions_def")
    return frames.join_enrich(writes, cat, ["asset_key"]).select(
        "id", "asset_key", "group_name", "partitions_def", "partition", "timestamp")


def unknown_asset_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in the log or the lineage that the catalog does not know, with their counts."""
    ev = events_once(spark, tables_dir).where(F.col("asset_key").isNotNull()).groupBy("asset_key").agg(
        F.count(F.lit(1)).alias("n_events"))
    deps = read(spark, tables_dir, "asset_deps")
    ends = deps.select(F.explode(F.array(json_key("parent_key"), json_key("child_key"))).alias("asset_key"))
    ed = ends.groupBy("asset_key").agg(F.count(F.lit(1)).alias("n_edges"))
    known = catalog(spark, tables_dir).select("asset_key")
    both = ev.join(ed, "asset_key", "full").join(known, "asset_key", "left_anti")
    return both.select("asset_key", F.coalesce("n_events", F.lit(0)).alias("n_events"),
                       F.coalesce("n_edges", F.lit(0)).alias("n_edges"))


# Reference SQL (DuckDB). Keys are normalized the same way: JSON arrays as they are, legacy text
# split on every run of characters other than ASCII letters, digits and '_'.

NORMALIZED_EVENTS_SQL = r"""
  SELECT id, run_id, event, event_type, timestamp, step_key, partition,
         CASE WHEN asset_key IS NULL THEN NULL
              WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
              ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
         END AS asset_key
  FROM (SELECT DISTINCT ON (id) * FROM event_logs)
"""

RUN_STATS_SQL = """
SELECT run_id,
  count(*) FILTER (WHERE event_type = 'STEP_SUCCESS') AS steps_succeeded,
  count(*) FILTER (WHERE event_type = 'STEP_FAILURE') AS steps_failed,
  count(*) FILTER (WHERE event_type = 'ASSET_MATERIALIZATION') AS materializations,
  count(*) FILTER (WHERE event_type = 'STEP_EXPECTATION_RESULT') AS expectations,
  max(timestamp) FILTER (WHERE event_type = 'RUN_ENQUEUED') AS enqueued_time,
  max(timestamp) FILTER (WHERE event_type = 'RUN_STARTING') AS launch_time,
  max(timestamp) FILTER (WHERE event_type = 'RUN_START') AS start_time,
  max(timestamp) FILTER (WHERE event_type IN ('RUN_SUCCESS', 'RUN_FAILURE', 'RUN_CANCELED')) AS end_time
FROM (SELECT DISTINCT ON (id) * FROM event_logs) WHERE run_id IS NOT NULL GROUP BY run_id
"""

STEP_STATS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_logs WHERE run_id IS NOT NULL AND step_key IS NOT NULL),
g AS (
  SELECT run_id, step_key,
    count(*) FILTER (WHERE event_type = 'STEP_START') AS starts,
    min(timestamp) FILTER (WHERE event_type = 'STEP_START') AS start_time,
    arg_max(timestamp, id) FILTER (WHERE event_type IN ('STEP_SUCCESS', 'STEP_FAILURE')) AS end_time,
    arg_max(event_type, id) FILTER (WHERE event_type IN ('STEP_SUCCESS', 'STEP_FAILURE')) AS end_type,
    count(*) FILTER (WHERE event_type = 'STEP_RESTARTED') AS restarts
  FROM e GROUP BY run_id, step_key)
SELECT run_id, step_key, start_time, end_time,
  CASE end_type WHEN 'STEP_SUCCESS' THEN 'SUCCESS' WHEN 'STEP_FAILURE' THEN 'FAILURE' ELSE 'IN_PROGRESS' END AS status,
  restarts + 1 AS attempts
FROM g WHERE starts > 0
"""

STEP_ATTEMPTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_logs
           WHERE run_id IS NOT NULL AND step_key IS NOT NULL
             AND event_type IN ('STEP_START', 'STEP_RESTARTED', 'STEP_UP_FOR_RETRY', 'STEP_SUCCESS', 'STEP_FAILURE')),
o AS (SELECT * FROM e WHERE event_type IN ('STEP_START', 'STEP_RESTARTED')),
c AS (SELECT * FROM e WHERE event_type IN ('STEP_UP_FOR_RETRY', 'STEP_SUCCESS', 'STEP_FAILURE')),
m AS (
  SELECT o.run_id, o.step_key, o.id, o.timestamp AS start_time,
         arg_min(c.timestamp, c.id) AS end_time, arg_min(c.event_type, c.id) AS outcome
  FROM o LEFT JOIN c ON c.run_id = o.run_id AND c.step_key = o.step_key AND c.id > o.id
  GROUP BY o.run_id, o.step_key, o.id, o.timestamp)
SELECT run_id, step_key, CAST(row_number() OVER (PARTITION BY run_id, step_key ORDER BY id) AS INTEGER) AS attempt,
       start_time, end_time, outcome
FROM m
"""

LONGEST_STEPS_TOP_K_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_logs
           WHERE run_id IS NOT NULL AND step_key IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT run_id, step_key,
        min(timestamp) FILTER (WHERE event_type = 'STEP_START') AS s,
        max(timestamp) FILTER (WHERE event_type IN ('STEP_SUCCESS', 'STEP_FAILURE')) AS f
      FROM e GROUP BY run_id, step_key),
d AS (SELECT run_id, step_key, (epoch_us(f) - epoch_us(s)) / 1e6 AS duration_s FROM g
      WHERE s IS NOT NULL AND f IS NOT NULL AND f >= s)
SELECT CAST(row_number() OVER (ORDER BY duration_s DESC, run_id, step_key) AS INTEGER) AS rank,
       run_id, step_key, duration_s
FROM d ORDER BY duration_s DESC, run_id, step_key LIMIT 10
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, event_type, count(*) AS n_events
FROM (SELECT DISTINCT ON (id) * FROM event_logs) GROUP BY ALL
"""

_VISIBLE_WRITES_SQL = f"""
  SELECT e.* FROM ({NORMALIZED_EVENTS_SQL}) e LEFT JOIN asset_keys k ON k.asset_key = e.asset_key
  WHERE e.event_type = 'ASSET_MATERIALIZATION'
    AND (k.wipe_timestamp IS NULL OR e.timestamp IS NULL OR e.timestamp > k.wipe_timestamp)
"""

LATEST_MATERIALIZATIONS_SQL = f"""
SELECT asset_key, max(id) AS event_id, arg_max(run_id, id) AS run_id, arg_max(partition, id) AS partition,
       arg_max(timestamp, id) AS timestamp
FROM ({_VISIBLE_WRITES_SQL}) GROUP BY asset_key
"""

LATEST_MATERIALIZATION_PER_PARTITION_SQL = f"""
SELECT asset_key, partition, max(id) AS event_id, arg_max(run_id, id) AS run_id, arg_max(timestamp, id) AS timestamp
FROM ({_VISIBLE_WRITES_SQL}) GROUP BY asset_key, partition
"""

MATERIALIZATION_COUNTS_SQL = f"""
SELECT asset_key, partition, count(*) AS n_writes, max(id) AS last_event_id
FROM ({NORMALIZED_EVENTS_SQL}) WHERE event_type = 'ASSET_MATERIALIZATION' GROUP BY asset_key, partition
"""

ASSET_RUN_IDS_SQL = f"""
WITH g AS (SELECT asset_key, run_id, max(id) AS last_event_id FROM ({NORMALIZED_EVENTS_SQL})
           WHERE event_type = 'ASSET_MATERIALIZATION' AND run_id IS NOT NULL GROUP BY asset_key, run_id)
SELECT asset_key, run_id, last_event_id,
       CAST(row_number() OVER (PARTITION BY asset_key ORDER BY last_event_id DESC) AS INTEGER) AS recency
FROM g
"""

EVENT_HISTORY_FILTER_SQL = f"""
SELECT id, run_id, asset_key, partition, timestamp FROM ({_VISIBLE_WRITES_SQL})
WHERE id > (SELECT max(id) FROM event_logs WHERE timestamp < TIMESTAMP '2024-02-10 00:00:00')
  AND timestamp > TIMESTAMP '2024-02-01 00:00:00' AND timestamp < TIMESTAMP '2024-03-01 00:00:00'
ORDER BY id
"""

EVENTS_WITH_ASSET_CATALOG_SQL = f"""
SELECT e.id, e.asset_key, k.group_name, k.partitions_def, e.partition, e.timestamp
FROM ({NORMALIZED_EVENTS_SQL}) e JOIN asset_keys k ON k.asset_key = e.asset_key
WHERE e.event_type = 'ASSET_MATERIALIZATION'
"""

UNKNOWN_ASSET_KEYS_SQL = f"""
WITH e AS (SELECT asset_key, count(*) AS n_events FROM ({NORMALIZED_EVENTS_SQL}) WHERE asset_key IS NOT NULL GROUP BY 1),
d AS (SELECT k AS asset_key, count(*) AS n_edges FROM (
        SELECT parent_key AS k FROM asset_deps UNION ALL SELECT child_key FROM asset_deps) GROUP BY 1)
SELECT coalesce(e.asset_key, d.asset_key) AS asset_key, coalesce(n_events, 0) AS n_events, coalesce(n_edges, 0) AS n_edges
FROM e FULL JOIN d ON e.asset_key = d.asset_key
WHERE coalesce(e.asset_key, d.asset_key) NOT IN (SELECT asset_key FROM asset_keys)
"""


def partition_slice_read(spark: SparkSession, tables_dir: str, asset_key: str = '["stream","telemetry_hourly"]',
                         start: datetime | None = datetime(2024, 2, 1), end: datetime | None = datetime(2024, 3, 1),
                         keys: list[str] | None = None) -> DataFrame:
    """Writes of one dataset inside a time range and/or a list of partition keys."""
    writes = materializations(spark, tables_dir, ["asset_key", "partition", "timestamp"]).where(
        F.col("asset_key") == asset_key)
    return history.read_slice(writes, ["id", "partition", "timestamp"], "timestamp", start, end, "partition", keys)


def backfill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill and dataset: partitions targeted, done, failed and in progress."""
    return history.backfill_progress(read(spark, tables_dir, "run_tags"), current_runs(spark, tables_dir),
                                     events_once(spark, tables_dir, where=F.col("event_type").isin(
                                         "ASSET_MATERIALIZATION_PLANNED", "ASSET_MATERIALIZATION")))


PARTITION_SLICE_READ_SQL = f"""
SELECT id, partition, timestamp FROM ({NORMALIZED_EVENTS_SQL})
WHERE event_type = 'ASSET_MATERIALIZATION' AND asset_key = '["stream","telemetry_hourly"]'
  AND timestamp >= TIMESTAMP '2024-02-01 00:00:00' AND timestamp < TIMESTAMP '2024-03-01 00:00:00'
"""

BACKFILL_PROGRESS_SQL = f"""
WITH e AS ({NORMALIZED_EVENTS_SQL}),
m AS (SELECT DISTINCT run_id, value AS backfill_id FROM run_tags WHERE key = 'sys/backfill'),
r AS (SELECT run_id, arg_max(status, update_timestamp) AS status FROM run_updates GROUP BY run_id),
t AS (SELECT m.backfill_id, e.asset_key, e.partition,
             bool_or(coalesce(r.status IN ('FAILURE', 'CANCELED'), false)) AS failed_run
      FROM e JOIN m USING (run_id) LEFT JOIN r USING (run_id)
      WHERE e.event_type = 'ASSET_MATERIALIZATION_PLANNED' GROUP BY ALL),
w AS (SELECT DISTINCT m.backfill_id, e.asset_key, e.partition FROM e JOIN m USING (run_id)
      WHERE e.event_type = 'ASSET_MATERIALIZATION'),
k AS (SELECT t.*, w.backfill_id IS NOT NULL AS done FROM t LEFT JOIN w
      ON t.backfill_id = w.backfill_id AND t.asset_key IS NOT DISTINCT FROM w.asset_key
     AND t.partition IS NOT DISTINCT FROM w.partition)
SELECT backfill_id, asset_key, count(*) AS n_targeted, count(*) FILTER (WHERE done) AS n_done,
       count(*) FILTER (WHERE NOT done AND failed_run) AS n_failed,
       count(*) FILTER (WHERE NOT done AND NOT failed_run) AS n_in_progress
FROM k GROUP BY backfill_id, asset_key
"""
