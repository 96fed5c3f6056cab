import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from quarry.operators import frames, tables as T
from quarry.session import work_dir


@pytest.fixture()
def schema(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    T.create_schema(spark, name, work_dir(spark, "test"))
    yield name
    T.drop_schema(spark, name)


def test_slice_rewrite_is_idempotent(spark, schema):
    table = f"{schema}.slices"

    def write(day, value):
        rows = spark.createDataFrame([(value, day)] * 3, "b long, day date")
        T.replace_slices(spark, table, rows, "day", [day])

    write(date(2024, 1, 1), 1)
    write(date(2024, 1, 2), 2)
    write(date(2024, 1, 1), 3)
    assert sorted(r["b"] for r in spark.table(table).collect()) == [2, 2, 2, 3, 3, 3]
    T.replace_slices(spark, table, spark.createDataFrame([], "b long, day date"), "day", [date(2024, 1, 2)])
    assert sorted(r["b"] for r in spark.table(table).collect()) == [3, 3, 3]


def test_slice_rejects_rows_outside(spark, schema):
    rows = spark.createDataFrame([(1, date(2024, 1, 5))], "b long, day date")
    with pytest.raises(ValueError):
        T.replace_slices(spark, f"{schema}.x", rows, "day", [date(2024, 1, 1)])


def test_delete_update_insert(spark, schema):
    table = f"{schema}.ticks"
    spark.createDataFrame([(1, "A", "x"), (2, None, "y"), (3, "B", None)], "id long, s string, t string").write.saveAsTable(table)
    T.delete_where(spark, table, F.col("s") == "A")
    assert sorted(r["id"] for r in spark.table(table).collect()) == [2, 3]
    T.update_where(spark, table, {"s": "B"}, {"t": "z"})
    assert {r["id"]: r["t"] for r in spark.table(table).collect()} == {2: "y", 3: "z"}
    T.insert_rows(spark, table, spark.createDataFrame([("q", 9)], "s string, id int"))
    assert spark.table(table).where("id = 9").first()["t"] is None


def test_upsert_replay_is_idempotent(spark, schema):
    feed = spark.createDataFrame([("r1", 1, "QUEUED"), ("r1", 2, "SUCCESS"), ("r2", 1, "QUEUED")],
                                 "run_id string, ts long, status string")
    for batch in [feed.where("ts = 2"), feed.where("ts = 1"), feed.where("ts = 2")]:
        T.upsert_latest(spark, f"{schema}.cur", f"{schema}.hist", batch, ["run_id"], "ts")
    assert {r["run_id"]: r["status"] for r in spark.table(f"{schema}.cur").collect()} == {"r1": "SUCCESS", "r2": "QUEUED"}
    assert spark.table(f"{schema}.hist").count() == 3


def test_scd2_versions(spark):
    rows = [("r", 1, "QUEUED"), ("r", 2, "QUEUED"), ("r", 3, "STARTED"), ("r", 3, "STARTED"), ("r", 4, "SUCCESS")]
    out = T.scd2_versions(spark.createDataFrame(rows, "run_id string, ts long, status string"), "run_id", "ts", ["status"])
    got = sorted((r["valid_from"], r["valid_to"], r["is_current"]) for r in out.collect())
    assert got == [(1, 3, False), (3, 4, False), (4, None, True)]


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "ID int, provinceOrTerritory int")
    assert frames.normalize_names(df).columns == ["id", "province_or_territory"]
    with pytest.raises(ValueError):
        frames.normalize_names(spark.createDataFrame([(1, 2)], "aB int, a_b int"))


def test_register_keys_only_adds_unseen(spark, schema):
    reg = f"{schema}.registry"
    offer = spark.createDataFrame([("t", "k1"), ("t", "K1"), ("t", "k1")], "d string, p string")
    assert T.register_keys(spark, reg, offer, ["d", "p"]) == 2
    assert T.register_keys(spark, reg, offer, ["d", "p"]) == 0


def test_replayed_upsert_adds_no_history(spark, schema):
    rows = spark.createDataFrame([(1, 10, None), (1, 20, "b"), (2, 10, None), (2, 10, None)], "k long, t long, v string")
    for _ in range(2):
        T.upsert_latest(spark, f"{schema}.cur", f"{schema}.hist", rows, ["k"], "t")
    assert sorted(map(tuple, spark.table(f"{schema}.hist").drop(T.KEY_PART).collect()), key=str) == [(1, 10, None), (1, 20, "b"), (2, 10, None)]
    assert {tuple(r) for r in spark.table(f"{schema}.cur").drop(T.KEY_PART).collect()} == {(1, 20, "b"), (2, 10, None)}


def test_snapshot_closes_the_stored_version(spark, schema):
    table = f"{schema}.snapshots"
    feed = lambda *rows: spark.createDataFrame(list(rows), "k long, t long, v string")
    T.scd2_apply(spark, table, feed((1, 1, "a"), (2, 1, None)), "k", "t", ["v"])
    second = feed((1, 5, "b"), (2, 5, None), (3, 5, "new"))
    for _ in range(2):
        T.scd2_apply(spark, table, second, "k", "t", ["v"])
        got = {(r["k"], r["v"], r["valid_from"], r["valid_to"], r["is_current"]) for r in spark.table(table).collect()}
        assert got == {(1, "a", 1, 5, False), (1, "b", 5, None, True), (2, None, 1, None, True), (3, "new", 5, None, True)}
        assert spark.table(table).count() == 4


def test_upserts_and_snapshots_replace_only_parts_with_changed_keys(spark, schema):
    feed = lambda *rows: spark.createDataFrame(list(rows), "k long, t long, v string")
    written = lambda table: {r["part"]: r["file"] for r in spark.table(table).selectExpr(f"{T.KEY_PART} AS part", "input_file_name() AS file").collect()}
    first = feed(*[(k, 1, "a") for k in range(40)])
    T.upsert_latest(spark, f"{schema}.cur", f"{schema}.hist", first, ["k"], "t", parts=16)
    T.scd2_apply(spark, f"{schema}.snap", first, "k", "t", ["v"], parts=16)
    for table, apply in ((f"{schema}.cur", lambda b: T.upsert_latest(spark, f"{schema}.cur", f"{schema}.hist", b, ["k"], "t")),
                         (f"{schema}.snap", lambda b: T.scd2_apply(spark, f"{schema}.snap", b, "k", "t", ["v"]))):
        before = written(table)
        apply(feed((7, 9, "b")))
        after = written(table)
        assert len(before) > 5 and sum(after[p] != before[p] for p in before) == 1


def test_a_late_change_splits_a_version(spark, schema):
    feed = lambda *rows: spark.createDataFrame(list(rows), "k long, t long, v string")
    for batch in (feed((1, 1, "a"), (1, 9, "c")), feed((1, 5, "b")), feed((1, 5, "b"), (1, 6, "b"))):
        T.scd2_apply(spark, f"{schema}.snap", batch, "k", "t", ["v"], parts=2)
    assert {(r["v"], r["valid_from"], r["valid_to"]) for r in spark.table(f"{schema}.snap").collect()} == {("a", 1, 5), ("b", 5, 9), ("c", 9, None)}
