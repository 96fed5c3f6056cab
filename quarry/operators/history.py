"""Analytics over an event log and a runs table, for every run and dataset at once.

Column names default to the event-log layout (``id``, ``run_id``, ``event_type``, ``timestamp``,
``step_key``, ``asset_key``, ``partition``). Grouped results use aggregates that combine partially
before the shuffle (``count_if``, ``max``, ``max_by``), so a run or dataset holding a large share of
the log adds one partial row per task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


RUN_END_TYPES = ("RUN_SUCCESS", "RUN_FAILURE", "RUN_CANCELED")
STEP_END_TYPES = ("STEP_SUCCESS", "STEP_FAILURE")
ATTEMPT_OPEN_TYPES = ("STEP_START", "STEP_RESTARTED")
ATTEMPT_CLOSE_TYPES = ("STEP_UP_FOR_RETRY", "STEP_SUCCESS", "STEP_FAILURE")
FAILED_RUN_STATUSES = ("FAILURE", "CANCELED")


def _is(t: str | Sequence[str]) -> Column:
    return F.col("event_type").isin(list(t)) if not isinstance(t, str) else F.col("event_type") == t


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a naive UTC timestamp, as double (session time zone UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c.cast("timestamp")) / 1e6


def marker_spans(markers: DataFrame) -> DataFrame:
    """Named spans inside steps: the latest START and END mark (greatest id) of every run, step and
    marker, with the seconds between them. Marks of whole runs (no step) are left out."""
    latest = lambda edge: F.max(F.when(F.col("edge") == edge, F.struct("id", "timestamp")))["timestamp"]
    spans = markers.where(F.col("step_key").isNotNull()).groupBy("run_id", "step_key", "marker").agg(
        latest("START").alias("start_time"), latest("END").alias("end_time"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return spans.withColumn("duration_s", (micros("end_time") - micros("start_time")) / 1e6)


def hourly_load(runs: DataFrame, first: float, hours: int) -> DataFrame:
    """Load per hour from the Unix second ``first`` on: ``hour_no``, ``n_started``, ``peak_active`` and
    ``busy_s`` of runs active from ``start_time`` (included) to ``end_time`` (excluded).

    Starts and ends are summed per instant; within an hour a running sum follows them, and the net
    of all earlier hours is added, so no task sees more than one hour.
    """
    hour = F.greatest(F.floor((F.col("t") - first) / 3600), F.lit(-1)).cast("int")
    active = runs.where("end_time > start_time")
    steps = (active.select(F.col("start_time").alias("t"), F.lit(1).alias("change"))
             .unionByName(active.select(F.col("end_time").alias("t"), F.lit(-1).alias("change"))))
    every = runs.sparkSession.range(hours).select((F.col("id") * 3600.0 + first).alias("t"), F.lit(0).alias("change"))
    instants = steps.unionByName(every).groupBy("t").agg(F.sum("change").alias("change")).withColumn("hour_no", hour)
    # One row per hour: few enough to run through in one task.
    net = instants.groupBy("hour_no").agg(F.sum("change").alias("change"))
    before = net.select("hour_no", F.coalesce(F.sum("change").over(
        Window.orderBy("hour_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"))
    in_hour = Window.partitionBy("hour_no").orderBy("t")
    until = F.coalesce(F.lead("t").over(in_hour), (F.col("hour_no") + 1) * 3600.0 + first)
    level = instants.withColumns({"level": F.sum("change").over(in_hour), "until": until}).join(before, "hour_no")
    load = level.where(F.col("hour_no").between(0, hours - 1)).groupBy("hour_no").agg(
        F.max(F.col("level") + F.col("carried")).alias("peak_active"),
        F.sum((F.col("level") + F.col("carried")) * (F.col("until") - F.col("t"))).alias("busy_s"))
    started = runs.select(F.col("start_time").alias("t")).groupBy(hour.alias("hour_no")).agg(F.count("*").alias("n_started"))
    return load.join(started, "hour_no", "left").select("hour_no", F.coalesce("n_started", F.lit(0)).alias("n_started"), "peak_active", "busy_s")


def failure_causes(failures: DataFrame, jobs: DataFrame) -> DataFrame:
    """Step failures by job, step and error class: the last line of a failure's message up to its first
    colon. ``failures`` has the JSON body as ``event``; ``jobs`` names each run's job."""
    lines = F.filter(F.split(F.get_json_object("event", "$.message"), "\n"), lambda line: line.rlike(r"\S"))
    last = F.substring_index(F.try_element_at(lines, F.lit(-1)), ":", 1)
    named = failures.withColumn("error_class", F.regexp_replace(last, r"(?U)^\s+|\s+$", "")).join(jobs, "run_id", "left")
    return named.groupBy("job_name", "step_key", "error_class").agg(
        F.count("*").alias("n_failures"), F.count_distinct("run_id").alias("n_runs"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def filter_history(events: DataFrame, event_type: str | None = None, asset_keys: Sequence[str] | None = None,
                   partitions: Sequence[str] | None = None, after_cursor: int | None = None,
                   before_cursor: int | None = None, after_timestamp: datetime | None = None,
                   before_timestamp: datetime | None = None, run_ids: Sequence[str] | None = None) -> DataFrame:
    """Events matching every given condition; cursor and time bounds are strict and a null
    timestamp fails any time bound. All conditions reach the Parquet scan as pushed filters."""
    cond = F.lit(True)
    if event_type is not None:
        cond &= F.col("event_type") == event_type
    if asset_keys is not None:
        cond &= F.col("asset_key").isin(list(asset_keys))
    if partitions is not None:
        cond &= F.col("partition").isin(list(partitions))
    if run_ids is not None:
        cond &= F.col("run_id").isin(list(run_ids))
    if after_cursor is not None:
        cond &= F.col("id") > after_cursor
    if before_cursor is not None:
        cond &= F.col("id") < before_cursor
    if after_timestamp is not None:
        cond &= F.coalesce(F.col("timestamp") > F.lit(after_timestamp).cast("timestamp_ntz"), F.lit(False))
    if before_timestamp is not None:
        cond &= F.coalesce(F.col("timestamp") < F.lit(before_timestamp).cast("timestamp_ntz"), F.lit(False))
    return events.where(cond)


def run_stats(events: DataFrame) -> DataFrame:
    """Per run: step outcomes, writes, expectation results and the latest lifecycle times."""
    ts = F.col("timestamp")
    return events.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.count_if(_is("STEP_SUCCESS")).alias("steps_succeeded"),
        F.count_if(_is("STEP_FAILURE")).alias("steps_failed"),
        F.count_if(_is("ASSET_MATERIALIZATION")).alias("materializations"),
        F.count_if(_is("STEP_EXPECTATION_RESULT")).alias("expectations"),
        F.max(F.when(_is("RUN_ENQUEUED"), ts)).alias("enqueued_time"),
        F.max(F.when(_is("RUN_STARTING"), ts)).alias("launch_time"),
        F.max(F.when(_is("RUN_START"), ts)).alias("start_time"),
        F.max(F.when(_is(RUN_END_TYPES), ts)).alias("end_time"),
    )


def step_stats(events: DataFrame) -> DataFrame:
    """Per (run, step) with a start: first start, last end, final status and attempt count."""
    steps = events.where(F.col("run_id").isNotNull() & F.col("step_key").isNotNull())
    end = F.max_by(F.struct(F.col("timestamp").alias("ts"), F.col("event_type").alias("type")),
                   F.when(_is(STEP_END_TYPES), F.col("id")))
    agg = steps.groupBy("run_id", "step_key").agg(
        F.count_if(_is("STEP_START")).alias("_starts"),
        F.min(F.when(_is("STEP_START"), F.col("timestamp"))).alias("start_time"),
        end.alias("_end"),
        F.count_if(_is("STEP_RESTARTED")).alias("_restarts"),
    )
    status = (F.when(F.col("_end.type") == "STEP_SUCCESS", "SUCCESS")
              .when(F.col("_end.type") == "STEP_FAILURE", "FAILURE").otherwise("IN_PROGRESS"))
    return agg.where(F.col("_starts") > 0).select(
        "run_id", "step_key", "start_time", F.col("_end.ts").alias("end_time"), status.alias("status"),
        (F.col("_restarts") + 1).alias("attempts"),
    )


def step_attempts(events: DataFrame, buckets: int = 64) -> DataFrame:
    """Intervals of each step attempt: from a start or restart to the next retry request, success
    or failure of the same step (null end when none follows).

    Only the five attempt event types take part. Each step's markers are cut into ``buckets`` id
    ranges: windows run inside a (run, step, range), and two small per-range tables carry the first
    closing event of later ranges and the number of attempts opened in earlier ranges, so a step
    with a great many attempts is spread over many tasks.
    """
    marks = events.where(
        F.col("run_id").isNotNull() & F.col("step_key").isNotNull()
        & _is(ATTEMPT_OPEN_TYPES + ATTEMPT_CLOSE_TYPES)
    ).select("run_id", "step_key", "id", "event_type", "timestamp")
    span = marks.agg(F.min("id"), F.max("id")).first()
    lo, hi = (int(span[0]), int(span[1])) if span[0] is not None else (0, 0)
    width = max((hi - lo) // buckets + 1, 1)
    marks = marks.withColumn("_b", F.floor((F.col("id") - F.lit(lo)) / F.lit(width)).cast("long"))
    step, rng = ["run_id", "step_key"], ["run_id", "step_key", "_b"]
    is_open, is_close = _is(ATTEMPT_OPEN_TYPES), _is(ATTEMPT_CLOSE_TYPES)
    close = F.when(is_close, F.struct(F.col("timestamp").alias("ts"), F.col("event_type").alias("type")))
    following = Window.partitionBy(*rng).orderBy("id").rowsBetween(1, Window.unboundedFollowing)
    local = marks.withColumn("_close", F.first(close, ignorenulls=True).over(following))
    per_range = marks.groupBy(*rng).agg(
        F.min_by(close, F.when(is_close, F.col("id"))).alias("_first_close"),
        F.count_if(is_open).alias("_opens"))
    later = Window.partitionBy(*step).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    earlier = Window.partitionBy(*step).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(*rng, F.first("_first_close", ignorenulls=True).over(later).alias("_later_close"),
                             F.coalesce(F.sum("_opens").over(earlier), F.lit(0)).alias("_before"))
    opens = local.where(is_open).join(carry, rng, "left")
    # Attempt number: opens in earlier ranges plus this open's position among the range's opens.
    local_opens = Window.partitionBy(*rng).orderBy("id")
    opens = opens.withColumn("_k", F.row_number().over(local_opens))
    chosen = F.coalesce(F.col("_close"), F.col("_later_close"))
    return opens.select(
        "run_id", "step_key", (F.col("_before") + F.col("_k")).cast("int").alias("attempt"),
        F.col("timestamp").alias("start_time"), chosen["ts"].alias("end_time"), chosen["type"].alias("outcome"),
    )


def step_durations(events: DataFrame) -> DataFrame:
    """Per (run, step): seconds from its earliest start to its latest success or failure, for steps
    having both with the end not before the start; null timestamps are ignored."""
    ts = F.col("timestamp")
    agg = events.where(F.col("run_id").isNotNull() & F.col("step_key").isNotNull() & ts.isNotNull()).groupBy(
        "run_id", "step_key").agg(
        F.min(F.when(_is("STEP_START"), ts)).alias("_start"),
        F.max(F.when(_is(STEP_END_TYPES), ts)).alias("_end"),
    )
    return agg.where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_end") >= F.col("_start"))).select(
        "run_id", "step_key", (epoch_seconds("_end") - epoch_seconds("_start")).alias("duration_s"))


def latest_per_group(events: DataFrame, by: Sequence[str], fields: Sequence[str], order: str = "id") -> DataFrame:
    """Per group, the fields of the row with the greatest ``order`` (null group values form their
    own group)."""
    picked = events.groupBy(*by).agg(F.max_by(F.struct(*fields), F.col(order)).alias("_r"))
    return picked.select(*by, *[F.col(f"_r.{f}").alias(f) for f in fields])


def partition_counts(writes: DataFrame, after_cursor: int | None = None) -> DataFrame:
    """Writes per (dataset, partition) after a cursor, with the newest event id."""
    if after_cursor is not None:
        writes = writes.where(F.col("id") > after_cursor)
    return writes.groupBy("asset_key", "partition").agg(
        F.count(F.lit(1)).alias("n_writes"), F.max("id").alias("last_event_id"))


def run_ids_by_dataset(writes: DataFrame) -> DataFrame:
    """Runs that wrote each dataset with their last write id and recency (1 = newest)."""
    per_run = writes.where(F.col("run_id").isNotNull()).groupBy("asset_key", "run_id").agg(
        F.max("id").alias("last_event_id"))
    w = Window.partitionBy("asset_key").orderBy(F.col("last_event_id").desc())
    return per_run.withColumn("recency", F.row_number().over(w))


def unfinished_partitions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Partitions whose latest planned write did not land: FAILED when the planning run failed, IN_PROGRESS when it
    has not ended or is unknown.

    A partition is finished when the run that planned it last also made its latest write, whichever was recorded
    first. Runs that succeeded or were canceled leave nothing unfinished. Two ``max_by`` aggregates per partition and
    one join to the current runs table.
    """
    def latest(kind: str) -> Column:
        return F.max_by(F.struct("run_id"), F.when(_is(kind), F.col("id")))

    planned, written = "ASSET_MATERIALIZATION_PLANNED", "ASSET_MATERIALIZATION"
    agg = events.where(F.col("partition").isNotNull() & _is((planned, written))).groupBy("asset_key", "partition").agg(
        latest(planned).alias("p"), latest(written).alias("m"))
    open_parts = agg.where(F.col("p").isNotNull() & ~F.coalesce(F.col("m.run_id") == F.col("p.run_id"), F.lit(False))).select(
        "asset_key", "partition", F.col("p.run_id").alias("run_id"))
    out = open_parts.join(runs.select("run_id", F.col("status").alias("_status")), "run_id", "left")
    status = F.when(F.col("_status") == "FAILURE", "FAILED").otherwise("IN_PROGRESS")
    return out.where(~F.coalesce(F.col("_status").isin("SUCCESS", "CANCELED"), F.lit(False))).select(
        "asset_key", "partition", status.alias("status"), "run_id")


def run_groups(runs: DataFrame) -> DataFrame:
    """Each run with its group (root run id, or itself), the group's size and whether it is the root."""
    g = runs.select("run_id", F.coalesce("root_run_id", "run_id").alias("root_run_id"))
    sizes = g.groupBy("root_run_id").agg(F.count(F.lit(1)).alias("group_size"))
    return g.join(sizes, "root_run_id").select(
        "run_id", "root_run_id", "group_size", (F.col("run_id") == F.col("root_run_id")).alias("is_root"))


def run_durations(runs: DataFrame) -> DataFrame:
    """Per run: duration and queue time in seconds, a failure flag and a ``job/partition`` label."""
    return runs.select(
        "run_id",
        (F.col("end_time") - F.col("start_time")).alias("duration_s"),
        (F.col("start_time") - epoch_seconds("create_timestamp")).alias("queue_s"),
        F.coalesce(F.col("status") == "FAILURE", F.lit(False)).alias("failed"),
        F.concat(F.col("job_name"), F.lit("/"), F.coalesce(F.col("partition"), F.lit("-"))).alias("label"),
    )


def job_reliability(runs: DataFrame) -> DataFrame:
    """Per job and UTC day of creation: runs, failures, finished runs, success rate and durations."""
    dur = F.col("end_time") - F.col("start_time")
    st = F.col("status")
    agg = runs.groupBy("job_name", F.to_date("create_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(st == "FAILURE").alias("n_failed"),
        F.count_if(st.isin("SUCCESS", "FAILURE", "CANCELED")).alias("n_finished"),
        F.count_if(st == "SUCCESS").alias("_ok"),
        F.percentile(dur, 0.5).alias("p50_duration_s"),
        F.max(dur).alias("max_duration_s"),
    )
    return agg.select("job_name", "day", "n_runs", "n_failed", "n_finished",
                      F.try_divide(F.col("_ok"), F.when(F.col("n_finished") > 0, F.col("n_finished"))).alias("success_rate"),
                      "p50_duration_s", "max_duration_s")


def tick_summary(ticks: DataFrame) -> DataFrame:
    """Per schedule or sensor: ticks by status, runs requested, last tick time and last cursor."""
    st = F.col("status")
    return ticks.groupBy("instigator_name").agg(
        F.max("instigator_type").alias("instigator_type"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_if(st == "SUCCESS").alias("n_success"),
        F.count_if(st == "SKIPPED").alias("n_skipped"),
        F.count_if(st == "FAILURE").alias("n_failure"),
        F.count_if(st == "STARTED").alias("n_started"),
        F.coalesce(F.sum(F.size("run_ids")), F.lit(0)).cast("bigint").alias("n_runs_requested"),
        F.max("timestamp").alias("last_tick_at"),
        F.max_by(F.col("cursor"), F.when(F.col("cursor").isNotNull(), F.col("id"))).alias("last_cursor"),
    )


def daily_counts(events: DataFrame, by: Sequence[str] = ("event_type",)) -> DataFrame:
    """Events per UTC day (null timestamps under a null day) and the given columns."""
    return events.groupBy(F.to_date("timestamp").alias("day"), *by).agg(F.count(F.lit(1)).alias("n_events"))


def read_slice(df: DataFrame, columns: Sequence[str], time_col: str | None = None, start: datetime | None = None,
               end: datetime | None = None, partition_col: str | None = None,
               keys: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of rows within ``[start, end)`` on ``time_col`` and/or whose partition is in
    ``keys``. Every condition given must hold; a given but empty key list selects nothing; a null
    time never falls in a range. The result keeps its columns and types when empty."""
    cond = F.lit(True)
    if start is not None:
        cond &= F.coalesce(F.col(time_col) >= F.lit(start).cast("timestamp_ntz"), F.lit(False))
    if end is not None:
        cond &= F.coalesce(F.col(time_col) < F.lit(end).cast("timestamp_ntz"), F.lit(False))
    if keys is not None:
        cond &= F.col(partition_col).isin(list(keys)) if keys else F.lit(False)
    return df.where(cond).select(*columns)


def backfill_progress(tags: DataFrame, runs: DataFrame, events: DataFrame, tag_key: str = "sys/backfill") -> DataFrame:
    """Per backfill and dataset: partitions targeted (planned by its runs), done (written by one of
    its runs), failed (not done, and a planning run failed or was canceled) and in progress."""
    members = tags.where(F.col("key") == tag_key).select("run_id", F.col("value").alias("backfill_id")).distinct()
    state = runs.select("run_id", "status")
    planned = events.where((F.col("event_type") == "ASSET_MATERIALIZATION_PLANNED")).select(
        "run_id", "asset_key", "partition").join(members, "run_id").join(state, "run_id", "left")
    targeted = planned.groupBy("backfill_id", "asset_key", "partition").agg(
        F.bool_or(F.coalesce(F.col("status").isin(*FAILED_RUN_STATUSES), F.lit(False))).alias("_failed_run"))
    written = events.where(F.col("event_type") == "ASSET_MATERIALIZATION").select(
        "run_id", "asset_key", "partition").join(members, "run_id").select(
        "backfill_id", "asset_key", "partition").distinct().withColumn("_done", F.lit(True))
    keyed = targeted.join(written, [targeted["backfill_id"] == written["backfill_id"],
                                    targeted["asset_key"].eqNullSafe(written["asset_key"]),
                                    targeted["partition"].eqNullSafe(written["partition"])], "left").select(
        targeted["backfill_id"], targeted["asset_key"], "_failed_run", "_done")
    done = F.coalesce(F.col("_done"), F.lit(False))
    return keyed.groupBy("backfill_id", "asset_key").agg(
        F.count(F.lit(1)).alias("n_targeted"),
        F.count_if(done).alias("n_done"),
        F.count_if(~done & F.col("_failed_run")).alias("n_failed"),
        F.count_if(~done & ~F.col("_failed_run")).alias("n_in_progress"),
    )
