"""Calendar and partition operators: time windows, partition keys, cron windows, mappings between
partitioned datasets, and ranges of consecutive windows.

Timestamps are naive UTC values. Zones are applied with ``convert_timezone`` on naive values, so
the results do not depend on the session time zone. A time-partitioned dataset is described by
``partitions_def`` (``daily`` or ``hourly``), ``partition_start`` and ``timezone``. Daily windows run between
local midnights, from the first one at or after ``partition_start``, which is then local wall time; hourly windows
are UTC hours from the first full one at or after ``partition_start``, then a UTC time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.cron import parse_cron

DAILY_FORMAT = "yyyy-MM-dd"
HOURLY_FORMAT = "yyyy-MM-dd-HH':00'"
STATIC_REGIONS = ["emea", "amer", "apac", "latam"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def to_local(ts: str | Column, tz: str | Column) -> Column:
    """UTC naive timestamp to local wall time in ``tz``."""
    tz = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz, _c(ts))


def to_utc(local: str | Column, tz: str | Column) -> Column:
    """Local wall time in ``tz`` to a UTC naive timestamp (a skipped time moves forward)."""
    tz = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(tz, F.lit("UTC"), _c(local))


def _zone(c: str | Column) -> Column:
    return F.coalesce(_c(c), F.lit("UTC"))


def calendar(datasets: DataFrame, as_of: datetime, end_offset: int = 0) -> DataFrame:
    """Complete windows at ``as_of`` of every daily or hourly dataset.

    A window is listed when it ends at or before ``as_of``; ``end_offset`` adds (positive) or
    removes (negative) trailing windows. Output: ``asset_key, partition_key, window_start,
    window_end, idx`` where ``idx`` is the window's position from the first (0-based). The rows are
    generated per dataset with ``sequence``, so the calendar is built on the executors.
    """
    tz = _zone("timezone")
    start = F.col("partition_start")
    local_as_of = to_local(ntz(as_of), tz)
    daily = datasets.where(F.col("partitions_def") == "daily").select(
        "asset_key", tz.alias("_tz"), F.to_date(start + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")).alias("_first"),
        F.date_add(F.to_date(local_as_of), end_offset - 1).alias("_last"))
    daily = daily.select("asset_key", "_tz", "_first", F.explode(F.when(
        F.col("_last") >= F.col("_first"), F.sequence("_first", "_last"))).alias("_d")).select(
        "asset_key",
        F.date_format("_d", "yyyy-MM-dd").alias("partition_key"),
        to_utc(F.col("_d").cast("timestamp_ntz"), F.col("_tz")).alias("window_start"),
        to_utc(F.date_add("_d", 1).cast("timestamp_ntz"), F.col("_tz")).alias("window_end"),
        F.datediff("_d", "_first").alias("idx"),
    )
    first_hour = F.date_trunc("hour", start + F.expr("INTERVAL '0 00:59:59.999999' DAY TO SECOND")).cast("timestamp_ntz")
    last_hour = (F.date_trunc("hour", ntz(as_of)).cast("timestamp_ntz")
                 + F.make_dt_interval(F.lit(0), F.lit(end_offset - 1)))
    hourly = datasets.where(F.col("partitions_def") == "hourly").select(
        "asset_key", tz.alias("_tz"), first_hour.alias("_first"), last_hour.alias("_last"))
    hourly = hourly.select("asset_key", "_tz", "_first", F.explode(F.when(
        F.col("_last") >= F.col("_first"),
        F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR")))).alias("_h")).select(
        "asset_key",
        F.date_format("_h", HOURLY_FORMAT).alias("partition_key"),
        F.col("_h").alias("window_start"),
        (F.col("_h") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        ((F.unix_micros(F.col("_h").cast("timestamp")) - F.unix_micros(F.col("_first").cast("timestamp")))
         / 3_600_000_000).cast("int").alias("idx"),
    )
    return daily.unionByName(hourly)


def label_partitions(df: DataFrame, ts: str, tz: str, end_closed: bool = False, minute_offset: int = 0,
                     hour_offset: int = 0, day_offset: int = 0, week_start: int = 0) -> DataFrame:
    """Add hourly, daily, weekly and monthly partition keys of a timestamp column in ``tz``.

    Offsets shift each window's start (minutes past the hour, hours past midnight, day of week or
    month). ``week_start`` is 0 for Sunday-started weeks. With ``end_closed`` an instant on a
    boundary belongs to the earlier window. Null timestamps give null keys.
    """
    t = F.col(ts)
    if end_closed:
        t = t - F.expr("INTERVAL 1 MICROSECOND")
    local = to_local(t, tz)
    hour_local = local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minute_offset))
    day_local = local - F.make_dt_interval(F.lit(0), F.lit(hour_offset), F.lit(minute_offset))
    day = F.to_date(day_local)
    # dayofweek is 1 for Sunday; step back to the most recent week start.
    back = F.pmod(F.dayofweek(day) - 1 - F.lit(week_start), F.lit(7))
    week = F.date_sub(day, back)
    month_day = F.date_sub(day, F.lit(day_offset)) if day_offset else day
    month = F.date_add(F.trunc(month_day, "month"), F.lit(day_offset))
    return df.withColumns({
        "hour_key": F.date_format(F.date_trunc("hour", hour_local).cast("timestamp_ntz")
                                  + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minute_offset)), "yyyy-MM-dd-HH:mm"),
        "day_key": F.date_format(day, DAILY_FORMAT),
        "week_key": F.date_format(week, DAILY_FORMAT),
        "month_key": F.date_format(month, DAILY_FORMAT),
    })


def parse_keys(keys: DataFrame, as_of: datetime) -> DataFrame:
    """Check partition keys of daily and hourly datasets.

    ``keys`` carries ``asset_key, partition, partitions_def, partition_start, timezone``. A key is
    valid when it parses with its format, formats back to itself, starts at or after the dataset's
    start and ends by ``as_of``. Adds ``valid, window_start, window_end`` (UTC, null if unparsable).
    """
    tz = _zone("timezone")
    is_daily = F.col("partitions_def") == "daily"
    parsed_daily = F.try_to_timestamp(F.col("partition"), F.lit(DAILY_FORMAT)).cast("timestamp_ntz")
    parsed_hourly = F.try_to_timestamp(F.col("partition"), F.lit(HOURLY_FORMAT)).cast("timestamp_ntz")
    local_start = F.when(is_daily, parsed_daily).otherwise(parsed_hourly)
    fmt_back = F.when(is_daily, F.date_format(local_start, DAILY_FORMAT)).otherwise(
        F.date_format(local_start, HOURLY_FORMAT))
    w_start = F.when(is_daily, to_utc(local_start, tz)).otherwise(local_start)  # hourly keys are in UTC
    w_end = F.when(is_daily, to_utc(local_start + F.expr("INTERVAL 1 DAY"), tz)).otherwise(
        w_start + F.expr("INTERVAL 1 HOUR"))
    out = keys.withColumns({"window_start": w_start, "window_end": w_end})
    valid = ((fmt_back == F.col("partition")) & (local_start >= F.col("partition_start"))  # both in the zone of the key
             & (F.col("window_end") <= ntz(as_of)))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def expected_keys(datasets: DataFrame, dynamic: DataFrame, as_of: datetime) -> DataFrame:
    """Every expected partition key of every partitioned dataset at ``as_of``: calendar windows of
    daily and hourly datasets, the four regions of ``static:region``, date windows times regions of
    ``multi:date|region`` and the registered keys of ``dynamic:<name>``."""
    cal = calendar(datasets, as_of).select("asset_key", F.col("partition_key"))
    regions = F.array(*[F.lit(r) for r in STATIC_REGIONS])
    static = datasets.where(F.col("partitions_def") == "static:region").select(
        "asset_key", F.explode(regions).alias("partition_key"))
    multi = multi_keys(datasets, as_of).select("asset_key", "partition_key")
    dyn_defs = datasets.where(F.col("partitions_def").startswith("dynamic:")).select(
        "asset_key", F.substring_index("partitions_def", ":", -1).alias("partitions_def_name"))
    dyn = dyn_defs.join(dynamic.select("partitions_def_name", F.col("partition").alias("partition_key")),
                        "partitions_def_name").select("asset_key", "partition_key")
    return cal.unionByName(static).unionByName(multi).unionByName(dyn)


def multi_keys(datasets: DataFrame, as_of: datetime) -> DataFrame:
    """Keys of ``multi:date|region`` datasets: daily windows times regions, dimensions in name
    order joined by ``|``."""
    multi = datasets.where(F.col("partitions_def") == "multi:date|region").withColumn("partitions_def", F.lit("daily"))
    dates = calendar(multi, as_of).select("asset_key", F.col("partition_key").alias("date"))
    regions = F.array(*[F.lit(r) for r in STATIC_REGIONS])
    return dates.select("asset_key", "date", F.explode(regions).alias("region")).withColumn(
        "partition_key", F.concat_ws("|", "date", "region"))


def key_ranges(keys: DataFrame, by: Sequence[str], idx: str = "idx", key: str = "partition_key",
               extra: Sequence[str] = ()) -> DataFrame:
    """Merge rows with consecutive ``idx`` (gaps and islands) into ``start_key, end_key,
    n_partitions`` per group; ``extra`` columns must be constant within a run and join the group."""
    grp = F.col(idx) - F.row_number().over(Window.partitionBy(*by, *extra).orderBy(idx))
    islands = keys.withColumn("_grp", grp)
    return islands.groupBy(*by, *extra, "_grp").agg(
        F.min_by(key, idx).alias("start_key"), F.max_by(key, idx).alias("end_key"),
        F.count(F.lit(1)).alias("n_partitions"), F.min(idx).alias("first_idx"),
        F.max_by("window_end", idx).alias("last_end") if "window_end" in keys.columns else F.lit(None).alias("last_end"),
    ).drop("_grp")


#: Days between two ticks of the rarest schedule: 29 February skips a century year such as 2100.
LONGEST_CRON_GAP = 8 * 366


def cron_ticks(spark: SparkSession, crons: Sequence[str], tz: str, start: Column, end: Column) -> DataFrame:
    """Ticks of one or more cron schedules in ``tz`` between two UTC instants (a one-row span),
    as ``tick_local`` and ``tick`` (UTC). A local time skipped by a clock change ticks at the first
    valid instant after it; repeated local times tick once, at the earlier instant.

    The last tick before the span and the first after it are included, however rare the schedule.
    Each schedule expands to small integer sets; the ticks come from a day spine filtered by month,
    day and weekday, exploded over the hour and minute sets.
    """
    first, last = F.to_date(to_local(start, tz)), F.to_date(to_local(end, tz))
    span = spark.range(1).select(first.alias("_a"), last.alias("_b"))
    days = span.select("_a", "_b", F.explode(F.sequence(
        F.date_sub("_a", LONGEST_CRON_GAP), F.date_add("_b", LONGEST_CRON_GAP))).alias("day"))
    out = None
    for expr in crons:
        spec = parse_cron(expr)
        month_ok = F.month("day").isin(list(spec.months))
        dom_ok = F.dayofmonth("day").isin(list(spec.days))
        dow_ok = (F.dayofweek("day") - 1).isin(list(spec.weekdays))
        if spec.days_restricted and spec.weekdays_restricted:
            day_ok = dom_ok | dow_ok
        else:
            day_ok = dom_ok & dow_ok
        times = F.array(*[F.lit(h * 60 + m) for h in spec.hours for m in spec.minutes])
        on = days.where(month_ok & day_ok)
        around = on.agg(F.coalesce(F.max(F.when(F.col("day") < F.col("_a"), F.col("day"))), F.min("_a")).alias("_from"),
                        F.coalesce(F.min(F.when(F.col("day") > F.col("_b"), F.col("day"))), F.max("_b")).alias("_to"))
        t = on.crossJoin(F.broadcast(around)).where(F.col("day").between(F.col("_from"), F.col("_to"))).select("day", F.explode(times).alias("_m")).select(
            (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_m")))
            .alias("tick_local"))
        out = t if out is None else out.unionByName(t)
    utc = to_utc("tick_local", tz)
    # A skipped local time round-trips to a different wall time; it ticks when the gap ends,
    # which is the UTC instant of the gap's first whole hour.
    in_gap = to_local(utc, tz) != F.col("tick_local")
    gap_end = to_utc(F.date_trunc("hour", F.col("tick_local")).cast("timestamp_ntz"), tz)
    return out.select("tick_local", F.when(in_gap, gap_end).otherwise(utc).alias("tick")).dropDuplicates(["tick"])


def label_cron_windows(events: DataFrame, ts: str, crons: Sequence[str], tz: str) -> DataFrame:
    """Give each row the cron window ``[tick, next tick)`` containing its timestamp: ``window_key``
    (local tick time), ``window_start``, ``window_end`` (UTC).

    Windows are cut into UTC-day buckets and joined to the rows on the bucket, an equi-join that
    avoids a nested-loop range join; the tick table grows with the time span, not with the rows.
    """
    spark = events.sparkSession
    bounds = events.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if bounds["lo"] is None:
        return events.withColumns({"window_key": F.lit(None).cast("string"),
                                   "window_start": F.lit(None).cast("timestamp_ntz"),
                                   "window_end": F.lit(None).cast("timestamp_ntz")}).limit(0)
    ticks = cron_ticks(spark, crons, tz, ntz(bounds["lo"]), ntz(bounds["hi"]))
    # The tick table is bounded by the schedule and the time span; numbering it globally is cheap.
    windows = ticks.select(
        F.date_format(to_local("tick", tz), "yyyy-MM-dd-HH:mm").alias("window_key"),
        F.col("tick").alias("window_start"),
        F.lead("tick").over(Window.orderBy("tick")).alias("window_end"),
    ).where(F.col("window_end").isNotNull())
    buckets = windows.withColumn("_day", F.explode(F.sequence(
        F.to_date("window_start"), F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")))))
    rows = events.withColumn("_day", F.to_date(ts))
    joined = rows.join(buckets, "_day").where(
        (F.col(ts) >= F.col("window_start")) & (F.col(ts) < F.col("window_end")))
    return joined.drop("_day")


def overlapping_windows(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Pairs of child and parent windows that overlap in time, per edge.

    ``child`` has ``parent_key, child_key, child_partition, c_start, c_end``; ``parent`` has
    ``parent_key, parent_partition, p_start, p_end``. Both are cut into UTC-day buckets and joined
    on (parent dataset, bucket), then deduplicated.
    """
    def days(s: str, e: str) -> Column:
        return F.explode(F.sequence(F.to_date(s), F.to_date(F.col(e) - F.expr("INTERVAL 1 MICROSECOND"))))

    cb = child.withColumn("_day", days("c_start", "c_end"))
    pb = parent.withColumn("_day", days("p_start", "p_end"))
    pairs = cb.join(pb, ["parent_key", "_day"]).where(
        (F.col("p_start") < F.col("c_end")) & (F.col("p_end") > F.col("c_start")))
    return pairs.select("parent_key", "child_key", "child_partition", "parent_partition").distinct()
