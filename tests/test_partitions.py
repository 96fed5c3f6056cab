from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions.cron import parse_cron
from quarry.operators import partitions as P


def test_cron_fields():
    spec = parse_cron("0 14 * * 1-5")
    assert spec.minutes == (0,) and spec.hours == (14,) and spec.weekdays == (1, 2, 3, 4, 5)
    assert parse_cron("*/15 * * * 0,7").weekdays == (0,)


def test_skipped_local_time_ticks_when_the_gap_ends(spark):
    ticks = P.cron_ticks(spark, ["30 2 * * *"], "Europe/Berlin", P.ntz(datetime(2023, 3, 25)), P.ntz(datetime(2023, 3, 27)))
    got = {r["tick_local"].date().isoformat(): r["tick"] for r in ticks.collect()}
    # 02:30 does not exist on 2023-03-26 in Berlin; the tick is 03:00 CEST = 01:00 UTC.
    assert got["2023-03-26"] == datetime(2023, 3, 26, 1, 0)
    assert got["2023-03-25"] == datetime(2023, 3, 25, 1, 30)


def test_weeks_start_on_sunday_and_boundaries(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 6, 12),), (datetime(2024, 3, 31, 0, 30),)], "ts timestamp_ntz")
    rows = P.label_partitions(df, "ts", "Europe/Berlin").orderBy("ts").collect()
    assert rows[0]["week_key"] == "2024-03-03" and rows[0]["month_key"] == "2024-03-01"
    assert rows[1]["day_key"] == "2024-03-31" and rows[1]["hour_key"] == "2024-03-31-01:00"


def test_end_closed_puts_boundary_in_earlier_window(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 0, 0),)], "ts timestamp_ntz")
    assert P.label_partitions(df, "ts", "UTC").first()["day_key"] == "2024-01-02"
    assert P.label_partitions(df, "ts", "UTC", end_closed=True).first()["day_key"] == "2024-01-01"


def test_calendar_daily_in_zone_and_offsets(spark):
    ds = spark.createDataFrame([("x", "daily", datetime(2024, 3, 29), "Europe/Berlin")],
                               "asset_key string, partitions_def string, partition_start timestamp_ntz, timezone string")
    cal = P.calendar(ds, datetime(2024, 4, 1)).orderBy("idx").collect()
    assert [r["partition_key"] for r in cal] == ["2024-03-29", "2024-03-30", "2024-03-31"]
    # The summer-time day has 23 hours.
    assert (cal[2]["window_end"] - cal[2]["window_start"]).total_seconds() == 23 * 3600
    assert len(P.calendar(ds, datetime(2024, 4, 1), end_offset=1).collect()) == 4
    assert len(P.calendar(ds, datetime(2024, 4, 1), end_offset=-1).collect()) == 2


def test_key_ranges_merge_consecutive(spark):
    df = spark.createDataFrame([("a", i, f"k{i}") for i in [0, 1, 2, 5, 6, 9]], "asset_key string, idx int, partition_key string")
    rows = sorted((r["start_key"], r["end_key"], r["n_partitions"]) for r in P.key_ranges(df, ["asset_key"]).collect())
    assert rows == [("k0", "k2", 3), ("k5", "k6", 2), ("k9", "k9", 1)]


def test_cron_windows_label_rows(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 1, 12)), (2, datetime(2024, 1, 1, 13, 30))], "id int, ts timestamp_ntz")
    out = {r["id"]: r for r in P.label_cron_windows(df, "ts", ["30 2 * * *", "0 14 * * 1-5"], "Europe/Berlin").collect()}
    assert out[1]["window_key"] == "2024-01-01-02:30" and out[1]["window_end"] == datetime(2024, 1, 1, 13, 0)
    assert out[2]["window_key"] == "2024-01-01-14:00"


def _berlin_ticks(first_day, last_day):
    from datetime import timedelta, timezone
    from zoneinfo import ZoneInfo
    tz = ZoneInfo("Europe/Berlin")

    def utc(local):
        u = local.replace(tzinfo=tz).astimezone(timezone.utc)
        if u.astimezone(tz).replace(tzinfo=None) != local:
            u = local.replace(minute=0).replace(tzinfo=tz).astimezone(timezone.utc)
        return u.replace(tzinfo=None)

    ticks, d = set(), first_day
    while d <= last_day:
        ticks.add(utc(datetime(d.year, d.month, d.day, 2, 30)))
        if d.weekday() < 5:
            ticks.add(utc(datetime(d.year, d.month, d.day, 14, 0)))
        d += timedelta(days=1)
    return sorted(ticks), tz


def test_cron_window_labels_match_brute_force(spark, sf001):
    import bisect
    from datetime import timedelta, timezone
    from quarry.plans.partitions import cron_window_labels
    ev = {r["id"]: r["timestamp"] for r in spark.read.parquet(f"{sf001}/event_logs.parquet")
          .where("timestamp IS NOT NULL").select("id", "timestamp").distinct().collect()}
    lo, hi = min(ev.values()), max(ev.values())
    ticks, tz = _berlin_ticks(lo.date() - timedelta(days=2), hi.date() + timedelta(days=2))
    want = {}
    for i, t in ev.items():
        k = bisect.bisect_right(ticks, t) - 1
        local = ticks[k].replace(tzinfo=timezone.utc).astimezone(tz)
        want[i] = (local.strftime("%Y-%m-%d-%H:%M"), ticks[k], ticks[k + 1])
    got = {r["id"]: (r["window_key"], r["window_start"], r["window_end"]) for r in cron_window_labels(spark, sf001).collect()}
    assert got == want


def test_last_cron_tick_before_instant(spark):
    from pyspark.sql import functions as F
    as_of = datetime(2024, 4, 1)
    weekday = P.cron_ticks(spark, ["0 6 * * 1-5"], "UTC", P.ntz(datetime(2024, 3, 20)), P.ntz(as_of))
    assert weekday.where(F.col("tick") <= P.ntz(as_of)).agg(F.max("tick")).first()[0] == datetime(2024, 3, 29, 6)
    sp = P.cron_ticks(spark, ["30 2 * * *"], "America/Sao_Paulo", P.ntz(datetime(2024, 3, 20)), P.ntz(as_of))
    assert sp.where(F.col("tick") <= P.ntz(as_of)).agg(F.max("tick")).first()[0] == datetime(2024, 3, 31, 5, 30)


@pytest.mark.parametrize("cron,starts", [
    ("0 0 1 * *", [datetime(2024, 1, 1), datetime(2024, 2, 1)]),
    ("0 6 29 2 *", [datetime(2020, 2, 29, 6), datetime(2020, 2, 29, 6)]),
    ("0 0 1 7 *", [datetime(2023, 7, 1), datetime(2023, 7, 1)]),
])
def test_rare_schedules_keep_every_event(spark, cron, starts):
    events = spark.createDataFrame([(1, datetime(2024, 1, 20)), (2, datetime(2024, 2, 20))], "id long, ts timestamp_ntz")
    rows = P.label_cron_windows(events, "ts", [cron], "UTC").orderBy("id").collect()
    assert [r["window_start"] for r in rows] == starts
    assert all(r["window_end"] > r["ts"] for r in rows)


def test_first_window_starts_at_or_after_the_partition_start(spark):
    """Daily starts are local wall time, hourly ones UTC, whatever the zone."""
    rows = [("midnight", "daily", datetime(2024, 1, 3), "America/Sao_Paulo"), ("later", "daily", datetime(2024, 1, 3, 0, 0, 1), "Europe/Berlin"),
            ("hour", "hourly", datetime(2024, 1, 5, 9), "Europe/Berlin"), ("minute", "hourly", datetime(2024, 1, 5, 9, 1), None), ("none", "daily", None, None)]
    ds = spark.createDataFrame(rows, "asset_key string, partitions_def string, partition_start timestamp_ntz, timezone string")
    as_of = datetime(2024, 1, 5, 12)
    first = {r["asset_key"]: (r["partition_key"], r["window_start"]) for r in P.calendar(ds, as_of).where("idx = 0").collect()}
    assert first == {"midnight": ("2024-01-03", datetime(2024, 1, 3, 3)), "later": ("2024-01-04", datetime(2024, 1, 3, 23)),
                     "hour": ("2024-01-05-09:00", datetime(2024, 1, 5, 9)), "minute": ("2024-01-05-10:00", datetime(2024, 1, 5, 10))}
    keys = [("midnight", "2024-01-03", True), ("midnight", "2024-01-02", False), ("later", "2024-01-03", False), ("hour", "2024-01-05-09:00", True),
            ("minute", "2024-01-05-09:00", False), ("minute", "2024-01-05-10:00", True), ("none", "2024-01-03", False)]
    asked = spark.createDataFrame(keys, "asset_key string, partition string, want boolean").join(ds, "asset_key")
    assert all(r["valid"] == r["want"] for r in P.parse_keys(asked, as_of).collect())

