"""Jobs over the runs change feed, run tags and schedule/sensor ticks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import frames, history, stats
from quarry.plans.common import as_stored, current_runs, read


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, queue time, failure flag and label of every current run."""
    return history.run_durations(current_runs(spark, tables_dir))


def run_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with its root run, the size of that group and whether it is the root."""
    return history.run_groups(current_runs(spark, tables_dir))


def longest_run_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run whose duration equals its job's longest (ties kept)."""
    runs = current_runs(spark, tables_dir).select(
        "job_name", "run_id", (F.col("end_time") - F.col("start_time")).alias("duration_s"))
    return frames.rows_at_group_max(runs.where(F.col("duration_s").isNotNull()), ["job_name"], "duration_s")


def latest_runs_per_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest ``n`` runs of each job by creation time, ties sharing a rank."""
    runs = current_runs(spark, tables_dir).select("job_name", "run_id", "create_timestamp", "status")
    return frames.top_n_per_group(runs, ["job_name"], [F.col("create_timestamp").desc()], n)


def runs_select_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed current runs, chosen columns, sorted by creation time then run id."""
    return frames.select_where(
        current_runs(spark, tables_dir), ["run_id", "job_name", "status", "create_timestamp"],
        {"status": "FAILURE"}, ["create_timestamp", "run_id"])


def run_pages(spark: SparkSession, tables_dir: str, cursor: str | None = "second_page", limit: int = 50,
              job_name: str | None = None) -> DataFrame:
    """A page of current runs, newest storage id first, after a cursor run.

    ``cursor`` is a run id; the default ``'second_page'`` uses the last run of the first page, so
    the result is the second page. ``None`` starts at the top.
    """
    runs = current_runs(spark, tables_dir)
    filters = {"job_name": job_name} if job_name else None
    if cursor == "second_page":
        first = frames.keyset_page(runs, "id", None, limit, filters=filters)
        cursor_rows = first.orderBy("id").limit(1)
    elif cursor is None:
        cursor_rows = None
    else:
        cursor_rows = runs.where(F.col("run_id") == cursor)
    page = frames.keyset_page(runs, "id", cursor_rows, limit, filters=filters)
    pos = F.row_number().over(Window.orderBy(F.col("id").desc()))
    # The page holds at most ``limit`` rows, so numbering it in one task is bounded.
    return page.select(pos.alias("page_pos"), "id", "run_id", "status")


def job_reliability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and UTC day: runs, failures, success rate and duration statistics."""
    return history.job_reliability(current_runs(spark, tables_dir))


def hourly_run_load(spark: SparkSession, tables_dir: str, start: datetime = datetime(2024, 1, 1),
                    end: datetime = datetime(2024, 4, 1)) -> DataFrame:
    """Per UTC hour: runs started, most runs active at once and total running time. Runs still open
    are active until ``end``."""
    seconds = lambda t: t.replace(tzinfo=timezone.utc).timestamp()
    open_end = F.when(F.col("status").isin("QUEUED", "STARTED", "CANCELING"), F.lit(seconds(end)))
    runs = current_runs(spark, tables_dir).select("start_time", F.coalesce("end_time", open_end).alias("end_time"))
    load = history.hourly_load(runs.where("start_time is not null and end_time is not null"), seconds(start),
                               int((end - start).total_seconds() // 3600))
    hour = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour_no"))
    return load.select(hour.alias("hour"), "n_started", F.col("peak_active").cast("long").alias("peak_active"), "busy_s")


def run_duration_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe-style statistics of run durations per job."""
    runs = current_runs(spark, tables_dir).select(
        "job_name", (F.col("end_time") - F.col("start_time")).alias("duration_s"))
    out = stats.describe(runs.where(F.col("duration_s").isNotNull()), ["duration_s"], by=["job_name"])
    return out.drop("column_name")


def runs_by_tags(spark: SparkSession, tables_dir: str, wanted: dict | None = None) -> DataFrame:
    """Current runs carrying every requested tag (a list means any of its values)."""
    wanted = wanted or {"owner": ["team-ledger", "team-growth"], "priority": "0"}
    runs = current_runs(spark, tables_dir).select("run_id", "status")
    return frames.filter_by_tags(runs, read(spark, tables_dir, "run_tags"), wanted)


def run_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tag key, its sorted distinct values and the number of runs carrying it."""
    return frames.distinct_values(read(spark, tables_dir, "run_tags"), "key", "value", run="run_id").select(
        "key", "values", "n_runs")


def tag_value_cleanup(spark: SparkSession, tables_dir: str, key: str = "owner") -> DataFrame:
    """Owner tag values trimmed of surrounding white space and lower-cased, with the raw values
    behind each clean value and the number of runs carrying them."""
    tags = read(spark, tables_dir, "run_tags").where(F.col("key") == key)
    clean = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    return tags.groupBy(clean.alias("clean_value")).agg(
        F.array_sort(F.collect_set("value")).alias("raw_values"), F.count_distinct("run_id").alias("n_runs"))


def latest_ticks_per_instigator(spark: SparkSession, tables_dir: str, n: int = 3,
                                statuses: list[str] | None = None) -> DataFrame:
    """The newest ``n`` ticks of each schedule or sensor, optionally of given statuses."""
    ticks = read(spark, tables_dir, "job_ticks").select("instigator_name", "id", "status", "timestamp")
    if statuses:
        ticks = ticks.where(F.col("status").isin(statuses))
    return frames.top_n_per_group(ticks, ["instigator_name"],
                                  [F.col("timestamp").desc(), F.col("id").desc()], n, ties=False)


def sensor_tick_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule or sensor: ticks by status, runs requested, last tick and last cursor."""
    return history.tick_summary(read(spark, tables_dir, "job_ticks"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type, nulls and distinct values of the runs feed."""
    return frames.table_profile(as_stored(spark, tables_dir, "run_updates"))


def timestamp_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update times to zoned warehouse text and parsed back."""
    runs = read(spark, tables_dir, "run_updates").select("run_id", F.col("update_timestamp").alias("update_text"))
    as_text = frames.timestamps_to_text(runs, ["update_text"])
    back = frames.text_columns_to_timestamps(as_text.withColumn("back", F.col("update_text")), ["back"])
    return back.select("run_id", "update_text", "back")


_CURRENT_RUNS_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_timestamp DESC) AS _rn FROM run_updates
  ) WHERE _rn = 1
"""

RUN_DURATIONS_SQL = f"""
WITH r AS ({_CURRENT_RUNS_SQL})
SELECT run_id, end_time - start_time AS duration_s,
       start_time - epoch_us(create_timestamp) / 1e6 AS queue_s,
       coalesce(status = 'FAILURE', false) AS failed,
       job_name || '/' || coalesce(partition, '-') AS label
FROM r
"""

RUN_GROUPS_SQL = f"""
WITH r AS ({_CURRENT_RUNS_SQL}), g AS (SELECT run_id, coalesce(root_run_id, run_id) AS root_run_id FROM r)
SELECT run_id, root_run_id, count(*) OVER (PARTITION BY root_run_id) AS group_size,
       run_id = root_run_id AS is_root FROM g
"""

LONGEST_RUN_PER_JOB_SQL = f"""
WITH r AS (SELECT job_name, run_id, end_time - start_time AS duration_s FROM ({_CURRENT_RUNS_SQL})
           WHERE end_time IS NOT NULL AND start_time IS NOT NULL)
SELECT job_name, run_id, duration_s FROM r
WHERE duration_s = (SELECT max(duration_s) FROM r r2 WHERE r2.job_name = r.job_name)
"""

LATEST_RUNS_PER_JOB_SQL = f"""
SELECT * FROM (
  SELECT job_name, run_id, create_timestamp, status,
         CAST(rank() OVER (PARTITION BY job_name ORDER BY create_timestamp DESC) AS INTEGER) AS rank
  FROM ({_CURRENT_RUNS_SQL})
) WHERE rank <= 5
"""

RUNS_SELECT_WHERE_SQL = f"""
SELECT run_id, job_name, status, create_timestamp FROM ({_CURRENT_RUNS_SQL})
WHERE status = 'FAILURE' ORDER BY create_timestamp, run_id
"""

RUN_PAGES_SQL = f"""
WITH r AS ({_CURRENT_RUNS_SQL}),
c AS (SELECT min(id) AS cid FROM (SELECT id FROM r ORDER BY id DESC LIMIT 50))
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS page_pos, id, run_id, status
FROM (SELECT * FROM r WHERE id < (SELECT cid FROM c) ORDER BY id DESC LIMIT 50)
"""

JOB_RELIABILITY_REPORT_SQL = f"""
SELECT job_name, CAST(create_timestamp AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FAILURE') AS n_failed,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILURE', 'CANCELED')) AS n_finished,
       CASE WHEN count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILURE', 'CANCELED')) > 0 THEN
         count(*) FILTER (WHERE status = 'SUCCESS') * 1.0
         / count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILURE', 'CANCELED')) END AS success_rate,
       quantile_cont(end_time - start_time, 0.5) AS p50_duration_s,
       max(end_time - start_time) AS max_duration_s
FROM ({_CURRENT_RUNS_SQL}) GROUP BY job_name, CAST(create_timestamp AS DATE)
"""

RUN_DURATION_DESCRIBE_SQL = f"""
WITH r AS (SELECT job_name, end_time - start_time AS d FROM ({_CURRENT_RUNS_SQL}) WHERE end_time - start_time IS NOT NULL)
SELECT job_name, count(d) AS n, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min,
       quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75, max(d) AS max
FROM r GROUP BY job_name
"""

RUNS_BY_TAGS_SQL = f"""
SELECT run_id, status FROM ({_CURRENT_RUNS_SQL})
WHERE run_id IN (SELECT run_id FROM run_tags WHERE key = 'owner' AND value IN ('team-ledger', 'team-growth'))
  AND run_id IN (SELECT run_id FROM run_tags WHERE key = 'priority' AND value = '0')
"""

RUN_TAG_VALUES_SQL = """
SELECT key, coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []) AS values,
       count(DISTINCT run_id) AS n_runs
FROM run_tags GROUP BY key
"""

TAG_VALUE_CLEANUP_SQL = r"""
WITH t AS (SELECT run_id, value, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS clean_value
           FROM run_tags WHERE key = 'owner')
SELECT clean_value, coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []) AS raw_values,
       count(DISTINCT run_id) AS n_runs
FROM t GROUP BY clean_value
"""

LATEST_TICKS_PER_INSTIGATOR_SQL = """
SELECT * FROM (
  SELECT instigator_name, id, status, timestamp,
         CAST(row_number() OVER (PARTITION BY instigator_name ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank
  FROM job_ticks
) WHERE rank <= 3
"""

SENSOR_TICK_SUMMARY_SQL = """
SELECT instigator_name, max(instigator_type) AS instigator_type, count(*) AS n_ticks,
       count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE status = 'SKIPPED') AS n_skipped,
       count(*) FILTER (WHERE status = 'FAILURE') AS n_failure,
       count(*) FILTER (WHERE status = 'STARTED') AS n_started,
       coalesce(sum(len(run_ids)), 0) AS n_runs_requested,
       max(timestamp) AS last_tick_at,
       arg_max(cursor, id) FILTER (WHERE cursor IS NOT NULL) AS last_cursor
FROM job_ticks GROUP BY instigator_name
"""

TIMESTAMP_TEXT_ROUNDTRIP_SQL = """
SELECT run_id, strftime(update_timestamp, '%Y-%m-%d %H:%M:%S.%f') || ' +0000' AS update_text,
       update_timestamp AS back
FROM run_updates
"""

HOURLY_RUN_LOAD_SQL = f"""
WITH r AS (SELECT start_time AS s, coalesce(end_time, CASE WHEN status IN ('QUEUED', 'STARTED', 'CANCELING')
                                                           THEN epoch(TIMESTAMP '2024-04-01') END) AS e
           FROM ({_CURRENT_RUNS_SQL}) WHERE start_time IS NOT NULL),
k AS (SELECT * FROM r WHERE e IS NOT NULL),
h AS (SELECT epoch(t) AS a, t AS hour FROM (SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS t)),
i AS (SELECT a, a AS t FROM h UNION SELECT a, s FROM h JOIN k ON s >= a AND s < a + 3600),
n AS (SELECT a, t, (SELECT count(*) FROM k WHERE k.s <= i.t AND k.e > i.t) AS n FROM i),
p AS (SELECT a, max(n) AS peak FROM n GROUP BY a)
SELECT h.hour, (SELECT count(*) FROM k WHERE s >= h.a AND s < h.a + 3600) AS n_started, p.peak AS peak_active,
       coalesce((SELECT sum(least(e, h.a + 3600) - greatest(s, h.a)) FROM k WHERE e > s AND s < h.a + 3600 AND e > h.a), 0.0) AS busy_s
FROM h JOIN p ON p.a = h.a
"""
