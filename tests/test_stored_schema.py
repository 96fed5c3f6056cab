"""Checks of a table see the columns and types of its files; row counts do not depend on partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import udf
from quarry.plans import runs


@pytest.fixture()
def changed_tables(spark, sf0001, tmp_dir):
    """The census with a column added, one lost and one of another type; runs with a column added."""
    census = spark.read.parquet(f"{sf0001}/school_census.parquet")
    census.withColumn("added", F.lit(1)).drop("modalidade_inf").withColumn("nome", F.length("nome")).write.parquet(f"{tmp_dir}/school_census.parquet")
    spark.read.parquet(f"{sf0001}/run_updates.parquet").withColumn("added", F.lit("x")).write.parquet(f"{tmp_dir}/run_updates.parquet")
    spark.read.parquet(f"{sf0001}/run_tags.parquet").write.parquet(f"{tmp_dir}/run_tags.parquet")
    return tmp_dir


@pytest.mark.parametrize("parts", [1, 8])
def test_column_predicate_counts_values(spark, parts):
    df = spark.createDataFrame([(1.0,), (1.5,), (2.5,), (None,)] * 3, "x double").repartition(parts)
    assert tuple(udf.column_predicate(df, "x", lambda s: s.isna() | (s % 1 == 0)).first()) == (6, False)


def test_map_groups_splits_every_group_alike(spark):
    import pandas as pd
    df = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(2).alias("k"), "id")
    total = lambda pdf: pd.DataFrame({"k": [pdf["k"].iloc[0]], "id": [pdf["id"].sum()]})
    got = udf.map_groups(df, ["k"], total, "k int, id long", combine=total, max_group_rows=100)
    assert {tuple(r) for r in got.collect()} == {(1, sum(range(900))), (2, sum(range(900, 1000)))}


def test_map_groups_calls_the_function_for_every_small_group(spark):
    """Made-up rows: groups with null parts in their key, one longer than an Arrow batch, one cut into parts."""
    df = spark.range(60_000).select(F.when(F.col("id") < 25_000, F.lit("long")).when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("k"),
                                    (F.col("id") % 2).alias("j"), F.when(F.col("id") % 3 > 0, F.timestamp_micros("id")).cast("timestamp_ntz").alias("t"), "id")
    most = lambda part: (len(part["id"]), part["id"].sum(), np.fmax.reduce(part["t"]))
    merge = lambda part: (part["n"].sum(), part["total"].sum(), np.fmax.reduce(part["last"]))
    want = df.groupBy("k", "j").agg(F.count("id").alias("n"), F.sum("id").alias("total"), F.max("t").alias("last"))
    schema = "k string, j long, n long, total long, last timestamp_ntz"
    whole = udf.map_groups(df, ["k", "j"], most, schema, arrays=True)
    cut = udf.map_groups(df, ["k", "j"], most, schema, combine=merge, max_group_rows=1000, salt_on=["id"], arrays=True)
    for got, rows in ((whole, want), (cut, want.where("k is not null"))):
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))
