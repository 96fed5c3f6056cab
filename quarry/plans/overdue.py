"""Where the old data of overdue datasets comes from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import lineage as L
from quarry.plans.common import catalog
from quarry.plans.lineage import AS_OF, due_policies, minutes_overdue, writes_until
from quarry.plans.staleness import dataset_edges
from quarry.session import cut_lineage

#: Up to so many reads of parents are sent to the tasks that scan the writes; more are shuffled.
SENT_READS = 200_000


def writes_read(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """``reads`` (``parent_key``, and the ``id`` of a write that read it) with the parent's latest write before that one,
    ``parent_id``; null if it has none.

    The reads of a few datasets are far fewer than all writes, which then stay where they are and are reduced there.
    """
    few = reads.select("parent_key", "id").distinct()
    side = F.broadcast(few) if reads.count() <= SENT_READS else few
    earlier = writes.select(F.col("asset_key").alias("parent_key"), F.col("id").alias("_earlier"))
    found = earlier.join(side, "parent_key").where("_earlier < id").groupBy("parent_key", "id").agg(
        F.max("_earlier").alias("parent_id"))
    return reads.join(found, ["parent_key", "id"], "left")


def write_roots(targets: DataFrame, writes: DataFrame, edges: DataFrame) -> DataFrame:
    """The datasets at the start of the lineage that the latest write of each of ``targets`` (``asset_key``) reflects.

    One row per ``asset_key`` and ``root_key``, with the oldest ``root_time`` over all paths between them. A dataset
    without a write where one was needed is a root without a time, and so is a target that was never written; no
    time is older than a missing one. ``edges`` are those between written datasets; self edges count for nothing. Each
    round goes back by one edge, to writes with smaller ids, so that cycles end too.
    """
    edges = L.clean_edges(edges)
    latest = writes.groupBy("asset_key").agg(F.max("id").alias("id"))
    ahead = cut_lineage(targets.select("asset_key", F.col("asset_key").alias("root_key")).join(latest, "asset_key", "left"))
    ends = None
    while not ahead.isEmpty():
        parents = edges.withColumnRenamed("child_key", "root_key")
        last = ahead.where("id is null").unionByName(ahead.where("id is not null").join(parents, "root_key", "left_anti"))
        ends = last if ends is None else ends.unionByName(last)
        reads = cut_lineage(ahead.where("id is not null").join(parents, "root_key").select("asset_key", "parent_key", "id"))
        ahead = cut_lineage(writes_read(reads, writes).select(
            "asset_key", F.col("parent_key").alias("root_key"), F.col("parent_id").alias("id")).distinct())
    if ends is None:
        ends = ahead
    times = ends.join(writes.select("id", "timestamp"), "id", "left").groupBy("asset_key", "root_key")
    return times.agg(F.when(F.count("*") == F.count("timestamp"), F.min("timestamp")).alias("root_time"))


def overdue_root_causes(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """For every dataset that is overdue at ``as_of``, the datasets whose old or missing data makes it late, and by how much."""
    cat = catalog(spark, tables_dir)
    sources = cat.where("is_source").select(F.col("asset_key").alias("parent_key"))
    policies = due_policies(spark, cat, as_of)
    edges = dataset_edges(spark, tables_dir).join(sources, "parent_key", "left_anti")
    roots = write_roots(policies, cut_lineage(writes_until(spark, tables_dir, as_of)), edges)
    late = minutes_overdue(F.col("tick"), F.col("freshness_lag_minutes"), F.col("root_time"))
    return roots.join(policies, "asset_key").select("asset_key", "root_key", "root_time", late.alias("minutes_overdue")).where(
        "minutes_overdue is null or minutes_overdue > 0")
