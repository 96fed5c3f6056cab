from pyspark.sql import functions as F

from quarry.operators import frames


def test_row_index_dense_and_partition_independent(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    a = frames.row_index(df.repartition(7), ["k"]).collect()
    assert sorted(r["row_index"] for r in a) == list(range(1000))
    assert all(r["row_index"] == r["k"] for r in a)


def test_sample_reproducible_and_bounded(spark):
    df = spark.range(0, 2000).select((F.col("id") % 500).alias("v"))
    a = sorted(r["v"] for r in frames.sample_rows(df, 0.1, 3).collect())
    b = sorted(r["v"] for r in frames.sample_rows(df.repartition(11), 0.1, 3).collect())
    assert a == b
    assert abs(len(a) - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5
    counts = {}
    for v in a:
        counts[v] = counts.get(v, 0) + 1
    assert max(counts.values()) <= 4


def test_keyset_page_and_top_n(spark):
    df = spark.createDataFrame([(i, f"r{i}", "j" if i % 2 else "k") for i in range(1, 11)], "id long, run_id string, job string")
    cur = df.where("run_id = 'r6'")
    assert [r["id"] for r in frames.keyset_page(df, "id", cur, 3).collect()] == [5, 4, 3]
    top = frames.top_n_per_group(df, ["job"], [F.col("id").desc()], 2).collect()
    assert sorted(r["id"] for r in top) == [7, 8, 9, 10]


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([(2, 3.0)], "a int, c double")
    rows = frames.union_by_name([a, b]).orderBy("a").collect()
    assert rows[0]["c"] is None and rows[1]["b"] is None


def test_timestamp_text_roundtrip_keeps_unparsable_text(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.000001 +0000",), ("not a time",)], "t string")
    assert dict(frames.text_columns_to_timestamps(df, ["t"]).dtypes)["t"] == "string"
