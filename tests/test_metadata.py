"""Metadata of writes: numbers among made-up odd JSON, and changes of columns."""

from quarry.plans import metadata
from pyspark.sql import functions as F


def test_only_numbers_become_measures(spark):
    bodies = ['{"metadata":{"rows":5,"share":0.25,"big":123456789012345678901234567890,"text":"7","flag":true,"none":null,"list":[1],"in":{"x":1}}}',
              '{"metadata":{"rows":7,"Rows":1}}', '{"metadata":[1,2]}', '{"metadata":3}', '{"other":{"rows":1}}', "not json", '{"metadata":{"rows":9}', None]
    rows = spark.createDataFrame([(i, "a", None if i < 2 else "p", b) for i, b in enumerate(bodies)], "id long, asset_key string, partition string, body string")
    got = {(r["id"], r["label"]): (r["value"], r["previous_value"], r["change"]) for r in
           metadata.with_previous(metadata.numbers_of(rows, "body")).collect()}
    assert got == {(0, "rows"): (5.0, None, None), (0, "share"): (0.25, None, None), (0, "big"): (123456789012345678901234567890.0, None, None),
                   (1, "rows"): (7.0, 5.0, 2.0), (1, "Rows"): (1.0, None, None)}


def test_previous_value_is_of_the_same_partition(spark):
    rows = spark.createDataFrame([(1, "a", "p", "n", 1.0), (2, "a", "q", "n", 5.0), (3, "b", "p", "n", 7.0), (4, "a", "p", "n", 4.0), (5, "a", "p", "m", 9.0)],
                                 "id long, asset_key string, partition string, label string, value double")
    assert {r["id"]: r["change"] for r in metadata.with_previous(rows).collect()} == {1: None, 2: None, 3: None, 4: 3.0, 5: None}


def test_column_changes(spark):
    schemas = [(1, "a", '[{"name":"x","type":"int"},{"name":"y","type":"int"}]'), (2, "a", '[{"name":"y","type":"int"},{"name":"x","type":"int"}]'),
               (3, "b", "[]"), (4, "a", '"text"'), (5, "a", None), (6, "a", '[{"name":"x","type":"int"},{"type":"int"},{"name":"x","type":"text"},{"name":"Y","type":"int"}]'),
               (7, "b", '[{"name":"z"}]'), (8, "a", "[]")]
    rows = spark.createDataFrame(schemas, "id long, asset_key string, schema string").select(
        "id", "asset_key", metadata.column_types(F.col("schema")).alias("columns")).where("columns is not null")
    got = {tuple(r) for r in metadata.schema_changes(rows).collect()}
    assert got == {(6, "x", "a", 2, "RETYPED", "int", "text"), (6, "y", "a", 2, "REMOVED", "int", None), (6, "Y", "a", 2, "ADDED", None, "int"),
                   (7, "z", "b", 3, "ADDED", None, None), (8, "x", "a", 6, "REMOVED", "text", None), (8, "Y", "a", 6, "REMOVED", "int", None)}
