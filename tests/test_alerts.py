"""Alerts from made-up run events: any arrival order gives the same alerts, and silence is noticed."""

import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quarry.operators import tables as T
from quarry.streaming import alerts

T0 = datetime(2024, 1, 1)
EVENT = "run_id string, event_type string, timestamp timestamp_ntz"


def at(seconds):
    return T0 + timedelta(seconds=seconds)


EVENTS = [("ok", "RUN_STARTING", 0), ("ok", "RUN_START", 180), ("ok", "RUN_SUCCESS", 3780), ("slow", "RUN_STARTING", 0), ("slow", "RUN_START", 181),
          ("slow", "RUN_FAILURE", 4000), ("dead", "RUN_STARTING", 5), ("dead", "STEP_START", 9), ("open", "RUN_START", 10), ("null", "RUN_STARTING", None),
          ("early", "RUN_STARTING", 0), ("early", "RUN_CANCELED", 20), ("again", "RUN_STARTING", 0), ("again", "RUN_STARTING", 900),
          ("again", "RUN_START", 950), ("again", "RUN_SUCCESS", 960), ("future", "RUN_STARTING", 90_000)]
WANT = {("slow", "START"): (at(180), at(181)), ("slow", "RUNTIME"): (at(3781), at(4000)), ("dead", "START"): (at(185), None),
        ("open", "RUNTIME"): (at(3610), None)}


def test_silence_is_reported(spark, tmp_dir):
    """The dataset is written once, now, and may be one second old. Nothing arrives after that."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([("a", now)], "asset_key string, timestamp timestamp_ntz").write.parquet(f"{tmp_dir}/in")
    rows = spark.readStream.schema("asset_key string, timestamp timestamp_ntz").parquet(f"{tmp_dir}/in").select(
        "asset_key", alerts.seconds("timestamp").alias("written"), F.lit(12.0).alias("lag"))
    found = []
    query = alerts.alert_changes(rows, "asset_key", ["written", "lag"], alerts.late_alerts).writeStream.option(
        "checkpointLocation", f"{tmp_dir}/checkpoint").foreachBatch(lambda batch, n: found.append((n, batch.collect()))).trigger(
        processingTime="1 second").start()
    try:
        for _ in range(60):
            time.sleep(1)
            if any(batch for _, batch in found):
                break
    finally:
        query.stop()
    (n, (row,)), = [f for f in found if f[1]]
    assert n > 0 and row["alert"] == "LATE" and abs(row["alerted_at"] - now - timedelta(seconds=12)) < timedelta(milliseconds=1)


def test_catching_up_goes_on_after_a_batch_that_was_cut_short():
    """A made-up query: it repeats an empty batch, then reads five rows, then finds nothing."""
    class Query:
        rows, seen, stopped = [0, 5, 0], 0, None

        @property
        def recentProgress(self):
            self.seen += 1
            return [SimpleNamespace(numInputRows=n) for n in self.rows[:self.seen]]

        def exception(self):
            return None

        def stop(self):
            self.stopped = self.seen

    query = Query()
    alerts.catch_up(query)
    assert query.stopped == 3
