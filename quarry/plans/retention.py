"""Retention of run history: old finished runs go with everything that belongs to them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import json_key
from quarry.operators import tables as T
from quarry.operators.frames import latest_per_key
from quarry.plans.common import read
from quarry.plans.maintenance import scratch_schema
from quarry.session import cut_lineage

#: In the order in which they are purged. What decides about a row always goes after it.
TABLES = ("asset_keys", "asset_event_tags", "event_logs", "run_tags", "run_updates")


def finished_before(updates: DataFrame, before: datetime) -> DataFrame:
    """Runs whose latest row says that they ended before ``before`` (UTC)."""
    last = latest_per_key(updates.select("run_id", "update_timestamp", "status", "end_time"), ["run_id"], "update_timestamp")
    ended = F.col("status").isin("SUCCESS", "FAILURE", "CANCELED") & (F.col("end_time") < before.replace(tzinfo=timezone.utc).timestamp())
    return last.where(ended).select("run_id")


def kept_rows(tables: dict[str, DataFrame], before: datetime) -> dict[str, DataFrame]:
    """The rows of each table that a purge keeps.

    Finished runs go with their updates, tags and events, and with the tags of those events. A dataset goes when it
    loses events and no event of any kind names it any more. Rows without a run or event id stay.
    """
    runs = cut_lineage(finished_before(tables["run_updates"], before))
    events = tables["event_logs"].select("id", "run_id", json_key("asset_key").alias("_key"))
    gone = cut_lineage(events.join(runs, "run_id", "left_semi").select("id", "_key"))
    named = events.join(runs, "run_id", "left_anti").select("_key").distinct()
    orphans = gone.select("_key").distinct().join(named, "_key", "left_anti")
    assets = tables["asset_keys"].withColumn("_key", json_key("asset_key")).join(orphans, "_key", "left_anti").drop("_key")
    tags = tables["asset_event_tags"].join(gone.select(F.col("id").alias("event_id")).distinct(), "event_id", "left_anti")
    kept = {name: tables[name].join(runs, "run_id", "left_anti") for name in ("event_logs", "run_tags", "run_updates")}
    return kept | {"asset_keys": assets, "asset_event_tags": tags}


def purge_runs(spark: SparkSession, schema: str, before: datetime) -> DataFrame:
    """Purge the tables of ``schema``; one row per table with the rows deleted and kept.

    Each table changes in one step, and the runs themselves go last. A purge that was stopped therefore finds the same
    runs when it is started again, and finishes the rest. Tables that lose nothing are not written.
    """
    kept = kept_rows({name: spark.table(f"{schema}.{name}") for name in TABLES}, before)
    counts = []
    for name in TABLES:
        table = f"{schema}.{name}"
        n_before, n_kept = spark.table(table).count(), kept[name].count()
        if n_kept < n_before:
            T.swap_contents(spark, table, kept[name])
        counts.append((name, n_before - n_kept, n_kept))
    return spark.createDataFrame(counts, "table_name string, n_deleted bigint, n_kept bigint")


def run_history_purge(spark: SparkSession, tables_dir: str, before: datetime = datetime(2024, 2, 1)) -> DataFrame:
    """Load the run history into a schema of its own and purge the runs that ended before ``before``."""
    schema = scratch_schema(spark, "retention")
    for name in TABLES:
        read(spark, tables_dir, name).write.saveAsTable(f"{schema}.{name}")
    return purge_runs(spark, schema, before)


RUN_HISTORY_PURGE_SQL = r"""
WITH l AS (SELECT run_id, arg_max({'s': status, 'e': end_time}, update_timestamp) AS last FROM run_updates GROUP BY run_id),
r AS (SELECT run_id FROM l WHERE last.s IN ('SUCCESS', 'FAILURE', 'CANCELED')
                             AND last.e < epoch(TIMESTAMP '2024-02-01 00:00:00')),
e AS (SELECT id, run_id IN (SELECT run_id FROM r) AS gone,
             CASE WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                  THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
                  ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
             END AS asset_key FROM event_logs),
k AS (SELECT asset_key FROM e WHERE asset_key IS NOT NULL GROUP BY asset_key HAVING bool_and(gone)),
d AS (SELECT 'run_updates' AS table_name, run_id IN (SELECT run_id FROM r) AS gone FROM run_updates
      UNION ALL SELECT 'run_tags', run_id IN (SELECT run_id FROM r) FROM run_tags
      UNION ALL SELECT 'event_logs', gone FROM e
      UNION ALL SELECT 'asset_event_tags', event_id IN (SELECT id FROM e WHERE gone) FROM asset_event_tags
      UNION ALL SELECT 'asset_keys', asset_key IN (SELECT asset_key FROM k) FROM asset_keys)
SELECT table_name, count(*) FILTER (WHERE gone) AS n_deleted, count(*) FILTER (WHERE gone IS NOT TRUE) AS n_kept
FROM d GROUP BY table_name
"""
