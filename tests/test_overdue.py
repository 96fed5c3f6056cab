"""Roots of old data, on a made-up lineage and against the freshness report."""

from datetime import datetime
from quarry.plans.overdue import overdue_root_causes, write_roots


def at(hour):
    return datetime(2024, 1, 1, hour)


def test_roots_follow_the_writes_that_were_read(spark):
    """``top`` reads ``a`` by two ways, once in an older version; ``late`` was written after it was needed."""
    edges = [("a", "left"), ("a", "top"), ("left", "top"), ("b", "top"), ("top", "top"), ("late", "odd"), ("b", "odd"), ("x", "y"), ("y", "x")]
    writes = [(1, "a", at(1)), (2, "left", at(2)), (3, "a", at(3)), (4, "b", at(4)), (5, "top", at(5)), (6, "odd", at(6)),
              (7, "late", at(7)), (8, "b", at(8)), (9, "x", at(9)), (10, "y", at(10)), (11, "x", None), (12, "alone", None)]
    targets = ["top", "odd", "never", "b", "x", "alone"]
    found = write_roots(spark.createDataFrame([(t,) for t in targets], "asset_key string"),
                        spark.createDataFrame(writes, "id long, asset_key string, timestamp timestamp_ntz"),
                        spark.createDataFrame(edges, "parent_key string, child_key string"))
    assert {tuple(r) for r in found.collect()} == {
        ("top", "a", at(1)), ("top", "b", at(4)), ("odd", "late", None), ("odd", "b", at(4)), ("never", "never", None),
        ("b", "b", at(8)), ("x", "y", None), ("alone", "alone", None)}
