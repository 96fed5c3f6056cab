"""Physical-plan checks: filters reach the Parquet scan, only needed columns are read, and event
deduplication is a hash aggregation."""

from quarry.plans import events


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_slice_read_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(events.partition_slice_read(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,ASSET_MATERIALIZATION)" in plan
    assert "event:" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "SortAggregate" not in plan


def test_history_filter_pushes_time_bounds(spark, sf001):
    plan = _plan(events.event_history_filter(spark, sf001))
    assert "GreaterThan(timestamp,2024-02-01" in plan and "LessThan(timestamp,2024-03-01" in plan
