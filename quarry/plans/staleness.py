"""Which datasets no longer reflect their code and inputs, why, and where that began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import json_key, path_of_json_key
from quarry.operators import lineage as L
from quarry.plans.common import catalog, edges, events_once, read, visible
from quarry.session import cut_lineage

#: Versions of a dataset that was written without one or never observed, and of one never written.
INITIAL, NEVER_WRITTEN = "INITIAL", "NULL"
INPUT_VERSION = "sys/input_data_version/"


def current_versions(cat: DataFrame, events: DataFrame, tags: DataFrame) -> DataFrame:
    """``asset_key``, the ``event_id`` of the latest write (of a source: of its latest observation) and its
    data ``version``."""
    kind = F.when(F.col("is_source"), "ASSET_OBSERVATION").otherwise("ASSET_MATERIALIZATION")
    latest = events.join(cat.select("asset_key", kind.alias("_kind")), "asset_key").where("event_type = _kind").groupBy(
        "asset_key").agg(F.max("id").alias("event_id"))
    version = tags.where("key = 'sys/data_version'").groupBy("event_id").agg(F.max("value").alias("_version"))
    missing = F.when(F.col("event_id").isNull() & ~F.col("is_source"), NEVER_WRITTEN).otherwise(INITIAL)
    return cat.select("asset_key", "is_source").join(latest, "asset_key", "left").join(version, "event_id", "left").select(
        "asset_key", "event_id", F.coalesce("_version", missing).alias("version"))


def stale_causes(cat: DataFrame, edge_df: DataFrame, events: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The status of every dataset of ``cat``, and the parents of the stale ones.

    The first table has ``asset_key``, ``status`` (MISSING, STALE, FRESH) and ``causes``:

    * CODE: the catalog's code version differs from the one recorded with the latest write,
    * DATA: a parent is stale, or its current version differs from the recorded one,
    * DEPENDENCIES: a version is recorded for a dataset that is no parent now, or none for a parent that is not stale.

    Sources are always fresh. So are written datasets that are partitioned or lie below a partitioned one. The second
    table has one row per ``asset_key`` and ``parent_key``, with ``parent_stale`` and ``changed`` (the parent's version
    differs). ``events`` are the visible writes and observations, ``tags`` their tags; self edges count for nothing.
    """
    e = L.clean_edges(edge_df)
    now = cut_lineage(current_versions(cat, events, tags))
    partitioned = cat.where(F.col("partitions_def").isNotNull()).select("asset_key")
    exempt = partitioned.unionByName(L.reachable(e, partitioned, "down")).distinct()
    judged = cat.where(~F.col("is_source")).join(now.where("event_id is not null"), "asset_key").join(exempt, "asset_key", "left_anti")

    code = tags.where("key = 'sys/code_version'").groupBy("event_id").agg(F.max("value").alias("_written_code"))
    judged = judged.join(code, "event_id", "left").select(
        "asset_key", "event_id", F.coalesce(F.col("_written_code") != F.col("code_version"), F.lit(False)).alias("code"))
    recorded = tags.where(F.col("key").startswith(INPUT_VERSION)).join(judged.select("event_id", "asset_key"), "event_id").groupBy(
        "asset_key", F.substring("key", len(INPUT_VERSION) + 1, 1 << 20).alias("path")).agg(
        F.max("value").alias("recorded"), F.lit(True).alias("has_tag"))
    parents = e.withColumnRenamed("child_key", "asset_key").join(judged.select("asset_key"), "asset_key", "left_semi").join(
        now.select(F.col("asset_key").alias("parent_key"), "version"), "parent_key", "left").select(
        "asset_key", "parent_key", path_of_json_key("parent_key").alias("path"), "version", F.lit(True).alias("is_parent"))
    inputs = cut_lineage(parents.join(recorded, ["asset_key", "path"], "full").select(
        "asset_key", "parent_key", F.coalesce("is_parent", F.lit(False)).alias("is_parent"), F.coalesce("has_tag", F.lit(False)).alias("has_tag"),
        (F.col("has_tag") & ~F.col("recorded").eqNullSafe(F.coalesce("version", F.lit(NEVER_WRITTEN)))).alias("differs")))

    # A dataset with any cause of its own, or an input that does not match, is stale; so is all that is judged below it.
    alone = judged.where("code").select("asset_key").unionByName(
        inputs.where("not is_parent or not has_tag or differs").select("asset_key")).distinct()
    below = L.reachable(e.join(judged.select(F.col("asset_key").alias("child_key")), "child_key", "left_semi"), alone, "down")
    stale = cut_lineage(alone.unionByName(below).distinct())

    inputs = inputs.join(stale.select(F.col("asset_key").alias("parent_key"), F.lit(True).alias("_stale")), "parent_key", "left").select(
        "asset_key", "parent_key", "is_parent", F.coalesce("_stale", F.lit(False)).alias("parent_stale"), "has_tag",
        F.coalesce(F.col("is_parent") & F.col("differs"), F.lit(False)).alias("changed"))
    inputs = cut_lineage(inputs.join(stale, "asset_key", "left_semi"))
    per = inputs.groupBy("asset_key").agg(
        F.bool_or(F.col("parent_stale") | F.col("changed")).alias("data"),
        F.bool_or(~F.col("is_parent") | (~F.col("has_tag") & ~F.col("parent_stale"))).alias("dependencies"))
    causes = F.array_compact(F.array(*[F.when(F.col(c), c.upper()) for c in ("code", "data", "dependencies")]))
    found = judged.join(stale, "asset_key", "left_semi").join(per, "asset_key", "left").select("asset_key", causes.alias("causes"))
    written = now.where("event_id is not null").select("asset_key", F.lit(True).alias("_written"))
    status = F.when(F.col("causes").isNotNull(), "STALE").when(F.col("is_source") | F.col("_written"), "FRESH").otherwise("MISSING")
    out = cat.join(found, "asset_key", "left").join(written, "asset_key", "left").select(
        "asset_key", status.alias("status"), F.coalesce("causes", F.array().cast("array<string>")).alias("causes"))
    return cut_lineage(out), inputs.where("is_parent").select("asset_key", "parent_key", "parent_stale", "changed")


def root_causes(status: DataFrame, parents: DataFrame) -> DataFrame:
    """For each stale dataset of ``stale_causes``, the changes that its staleness began with: ``asset_key``,
    ``cause_key``, ``category`` and the least ``distance`` between the two.

    A dataset's own CODE and DEPENDENCIES causes lie in itself. Changed data of a parent that is not stale lies in that
    parent. All of these are handed on to stale children, each round one edge further.
    """
    own = status.select("asset_key", F.explode("causes").alias("category")).where("category <> 'DATA'").select(
        "asset_key", F.col("asset_key").alias("cause_key"), "category", F.lit(0).alias("distance"))
    given = parents.where("changed and not parent_stale").select(
        "asset_key", F.col("parent_key").alias("cause_key"), F.lit("DATA").alias("category"), F.lit(1).alias("distance"))
    step = parents.where("parent_stale").select(F.col("asset_key").alias("_child"), F.col("parent_key").alias("asset_key"))
    found = newest = cut_lineage(own.unionByName(given))
    while True:
        ahead = newest.join(step, "asset_key").groupBy(F.col("_child").alias("asset_key"), "cause_key", "category").agg(
            (F.min("distance") + 1).alias("distance"))
        newest = cut_lineage(ahead.join(found, ["asset_key", "cause_key", "category"], "left_anti"))
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)


def history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Visible writes and observations, and all tags."""
    kinds = F.col("event_type").isin("ASSET_MATERIALIZATION", "ASSET_OBSERVATION")
    events = events_once(spark, tables_dir, where=kinds, columns=["id", "asset_key", "event_type", "timestamp"])
    return visible(events, catalog(spark, tables_dir)), read(spark, tables_dir, "asset_event_tags").select("event_id", "key", "value")


def stale_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dataset is missing, stale or fresh, and why."""
    return stale_causes(catalog(spark, tables_dir), dataset_edges(spark, tables_dir), *history(spark, tables_dir))[0]


def dataset_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage edges with their mapping and canonical keys."""
    return edges(spark, tables_dir).select(*[json_key(c).alias(c) for c in ("parent_key", "child_key")], "mapping")
