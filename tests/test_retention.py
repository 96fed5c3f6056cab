"""Purges of a small made-up run history, also one that is stopped half way, and deliveries with odd columns."""

import uuid
from datetime import datetime

import pytest

from quarry.operators import tables as T
from quarry.plans import retention
from quarry.session import work_dir
from quarry.sources import deliveries

OLD, NEW = datetime(2024, 1, 10).timestamp(), datetime(2024, 2, 10).timestamp()
CUTOFF = datetime(2024, 2, 1)


@pytest.fixture()
def schema(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    T.create_schema(spark, name, work_dir(spark, "test"))
    t = lambda h: datetime(2024, 1, 1, h)
    rows = {
        "run_updates": ([("old", "STARTED", t(1), None), ("old", "SUCCESS", t(2), OLD), ("old", "SUCCESS", t(2), OLD), ("new", "SUCCESS", t(3), NEW),
                         ("open", "STARTED", t(3), OLD), ("noend", "FAILURE", t(3), None), ("back", "SUCCESS", t(4), OLD), ("back", "STARTED", t(5), None)],
                        "run_id string, status string, update_timestamp timestamp_ntz, end_time double"),
        "run_tags": ([("old", "k"), ("new", "k"), (None, "k")], "run_id string, key string"),
        "event_logs": ([(1, "old", "a.b"), (1, "old", "a.b"), (2, "old", '["c"]'), (3, "new", "c"), (4, None, '["d"]'), (5, "old", None)],
                       "id long, run_id string, asset_key string"),
        "asset_event_tags": ([(1, 1), (2, 3), (3, None), (4, 2)], "id long, event_id long"),
        "asset_keys": ([('["a","b"]',), ('["c"]',), ('["d"]',), ('["never"]',)], "asset_key string")}
    for table, (data, columns) in rows.items():
        spark.createDataFrame(data, columns).write.saveAsTable(f"{name}.{table}")
    yield name
    T.drop_schema(spark, name)


WANT = {"run_updates": (3, 5), "run_tags": (1, 2), "event_logs": (4, 2), "asset_event_tags": (2, 2), "asset_keys": (1, 3)}


def purge(spark, schema):
    return {r[0]: tuple(r)[1:] for r in retention.purge_runs(spark, schema, CUTOFF).collect()}


def test_purge_takes_all_that_belongs_to_old_runs(spark, schema):
    assert purge(spark, schema) == WANT
    assert {r[0] for r in spark.table(f"{schema}.asset_keys").collect()} == {'["c"]', '["d"]', '["never"]'}
    assert purge(spark, schema) == {name: (0, kept) for name, (_, kept) in WANT.items()}


@pytest.mark.parametrize("done", range(5))
def test_a_stopped_purge_is_finished_by_the_next(spark, schema, monkeypatch, done):
    swap, calls = T.swap_contents, []

    def stops(*args):
        if len(calls) == done:
            raise RuntimeError("stopped")
        calls.append(swap(*args))

    with monkeypatch.context() as patched:
        patched.setattr(T, "swap_contents", stops)
        with pytest.raises(RuntimeError):
            purge(spark, schema)
    purge(spark, schema)
    assert {name: spark.table(f"{schema}.{name}").count() for name in retention.TABLES} == {name: kept for name, (_, kept) in WANT.items()}


def test_deliveries_are_taken_or_held_back_whole(spark, schema, tmp_dir):
    good = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id long, name string")
    made = {"good": good, "case": good.withColumnRenamed("name", "Name"), "order": good.select("name", "id"), "more": good.selectExpr("*", "1 AS z"),
            "text": good.selectExpr("string(id) AS id", "name"), "none": good.limit(0), "less": good.select("id")}
    for name, rows in made.items():
        rows.write.parquet(f"{tmp_dir}/in/{name}")
    for _ in range(2):  # the second time nothing doubles
        got = deliveries.admit(spark, {n: f"{tmp_dir}/in/{n}" for n in made}, good.schema, f"{schema}.census", f"{tmp_dir}/held").collect()
    assert {r[0]: tuple(r)[1:7] for r in got} == {
        "good": ([], [], [], True, True, 3), "case": (["Name"], ["name"], [], False, False, 0), "order": ([], [], [], False, False, 0),
        "more": (["z"], [], [], False, False, 0), "text": ([], [], ["id"], True, False, 0), "none": ([], [], [], True, True, 0),
        "less": ([], ["name"], [], False, False, 0)}
    assert spark.table(f"{schema}.census").count() == 3
    held = spark.read.parquet(next(r["held_at"] for r in got if r["delivery"] == "text"))
    assert held.dtypes == [("id", "string"), ("name", "string")] and held.count() == 3
