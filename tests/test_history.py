"""Spans, load, failure causes and registries on small made-up histories."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators import history, tables as T
from quarry.plans import maintenance, partitions


def test_latest_marks_make_the_span(spark):
    at = lambda m: datetime(2024, 1, 1, 0, m)
    marks = [(1, "r", "s", "load", "START", at(1)), (2, "r", "s", "load", "END", at(2)), (3, "r", "s", "load", "START", at(5)),
             (4, "r", None, "load", "START", at(5)), (5, "r", "s", "wait", "END", at(9)), (6, "r", "t", "load", "START", None),
             (7, "r", "t", "load", "END", at(3))]
    df = spark.createDataFrame(marks[::-1], "id long, run_id string, step_key string, marker string, edge string, timestamp timestamp_ntz")
    got = {(r["step_key"], r["marker"]): (r["start_time"], r["end_time"], r["duration_s"]) for r in history.marker_spans(df).collect()}
    assert got == {("s", "load"): (at(5), at(2), -180.0), ("s", "wait"): (None, at(9), None), ("t", "load"): (None, at(3), None)}


def test_load_counts_instants_not_neighbours(spark):
    hour = 3600.0
    runs = [(0.0, 1800.0), (1800.0, hour), (hour, hour), (-50.0, 3 * hour), (hour + 10, hour + 20), (hour + 15, hour + 30), (9 * hour, 10 * hour)]
    df = spark.createDataFrame(runs, "start_time double, end_time double")
    got = [tuple(r) for r in history.hourly_load(df, 0.0, 4).orderBy("hour_no").collect()]
    assert got == [(0, 2, 2, 2 * hour), (1, 3, 3, hour + 25), (2, 0, 1, hour), (3, 0, 0, 0.0)]


def test_failure_causes(spark):
    body = lambda m: json.dumps({"message": m})
    rows = [(1, "a", "s", body("Traceback\n  line\n KeyError : 'x': y \n \n")), (2, "a", "s", body("KeyError: z")), (3, "b", "s", "{broken"),
            (4, None, "s", body("\n ")), (5, "b", "s", body("Timeout"))]
    df = spark.createDataFrame(rows, "id long, run_id string, step_key string, event string").withColumn("timestamp", F.lit(None).cast("timestamp_ntz"))
    jobs = spark.createDataFrame([("a", "job")], "run_id string, job_name string")
    got = {(r["job_name"], r["error_class"]): (r["n_failures"], r["n_runs"]) for r in history.failure_causes(df, jobs).collect()}
    assert got == {("job", "KeyError"): (2, 1), (None, None): (2, 1), (None, "Timeout"): (1, 1)}


def test_removed_keys_can_come_back(spark):
    table = f"{maintenance.scratch_schema(spark, 'test')}.registry"
    keys = lambda *names: spark.createDataFrame([("d", n) for n in names], "def string, key string")
    T.register_keys(spark, table, keys("a", "A", "a "), ["def", "key"])
    assert T.remove_keys(spark, table, keys("a", "unknown"), ["def", "key"]) == 1
    assert T.remove_keys(spark, table, keys("a", "unknown"), ["def", "key"]) == 0
    assert {r["key"] for r in spark.table(table).collect()} == {"A", "a "}
    assert T.register_keys(spark, table, keys("a"), ["def", "key"]) == 1


def test_rollups(spark, sf001):
    out = partitions.rollup_readiness(spark, sf001).collect()
    parents = spark.read.parquet(f"{sf001}/asset_keys.parquet").where("partitions_def = 'static:region'").count()
    assert len(out) == 4 * parents
    assert {tuple(r["needed"]) for r in out if r["child_partition"] == "pacific"} == {("amer", "apac")}
    assert all(set(r["written"]) <= set(r["needed"]) and r["ready"] == (r["written"] == r["needed"]) for r in out)
    with pytest.raises(ValueError, match="mars"):
        partitions.rollup_readiness(spark, sf001, {"mars": ["east"]})


def test_unfinished_partitions(spark):
    """Plans (P) and writes (M) of made-up runs; the run's last state decides unless it made the latest write."""
    planned, written = "ASSET_MATERIALIZATION_PLANNED", "ASSET_MATERIALIZATION"
    cases = {"landed": [(planned, "ok"), (written, "ok")], "first": [(written, "failed"), (planned, "failed")],
             "failed": [(written, "ok"), (planned, "failed")], "other": [(planned, "failed"), (written, "ok")],
             "canceled": [(planned, "canceled")], "done": [(planned, "ok")], "open": [(planned, "open")], "unknown": [(planned, "gone")],
             "again": [(planned, "failed"), (planned, "open")], "only": [(written, "ok")]}
    rows = [(i, run, kind, "a", part) for i, (part, kind, run) in enumerate((p, k, r) for p, evs in cases.items() for k, r in evs)]
    events = spark.createDataFrame(rows, "id long, run_id string, event_type string, asset_key string, partition string")
    runs = spark.createDataFrame([("ok", "SUCCESS"), ("failed", "FAILURE"), ("canceled", "CANCELED"), ("open", "STARTED")], "run_id string, status string")
    got = {r["partition"]: (r["status"], r["run_id"]) for r in history.unfinished_partitions(events, runs).collect()}
    assert got == {"failed": ("FAILED", "failed"), "other": ("FAILED", "failed"), "open": ("IN_PROGRESS", "open"),
                   "unknown": ("IN_PROGRESS", "gone"), "again": ("IN_PROGRESS", "open")}
