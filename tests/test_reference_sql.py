"""Every job that has reference SQL beside its code gives the same rows as DuckDB at sf0.01."""

import inspect

import pytest

from quarry.plans import  partitions
from tests.oracle import assert_same


def test_time_partition_mapping_matches_reference_sql(spark, sf001):
    """Two million links, compared by child window: how many, the first, the last, and the sum of their digits as numbers."""
    figures = ("count(*) AS n, min(parent_partition) AS first, max(parent_partition) AS last, "
               "CAST(sum(CAST(replace(replace(parent_partition, '-', ''), ':', '') AS DOUBLE)) AS DOUBLE) AS total")
    by = "parent_key, child_key, child_partition"
    partitions.time_partition_mapping(spark, sf001).createOrReplaceTempView("time_links")
    assert_same(spark.sql(f"SELECT {by}, {figures} FROM time_links GROUP BY {by}"),
                f"SELECT {by}, {figures} FROM ({partitions.TIME_PARTITION_MAPPING_SQL}) GROUP BY {by}", sf001)
