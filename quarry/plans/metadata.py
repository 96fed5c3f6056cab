"""What datasets said about themselves when they were written: measures over time, and changes of their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import json_key
from quarry.operators.lineage import asof_previous
from quarry.plans.common import catalog, read, visible


def described_events(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...], **details: Column) -> DataFrame:
    """Visible events of the given kinds, one per id, with ``details`` taken from their bodies."""
    rows = read(spark, tables_dir, "event_logs").where(F.col("event_type").isin(*kinds) & F.col("asset_key").isNotNull())
    once = rows.select("id", json_key("asset_key").alias("asset_key"), "partition", "timestamp",
                       *[c.alias(name) for name, c in details.items()]).dropDuplicates(["id"])
    return visible(once, catalog(spark, tables_dir))


def numbers_of(events: DataFrame, body: str) -> DataFrame:
    """One row per number in the top-level object ``metadata`` of each JSON ``body``: ``label`` and ``value``.

    Texts, truth values, nulls, lists and objects are no numbers, whatever they hold. A body that is no JSON or has
    no such object gives no rows.
    """
    parsed = events.withColumn("_data", F.try_variant_get(F.try_parse_json(body), "$.metadata", "variant")).drop(body)
    entries = parsed.where(F.schema_of_variant("_data").startswith("OBJECT")).lateralJoin(
        events.sparkSession.tvf.variant_explode(F.col("_data").outer()))
    kind = F.schema_of_variant("value")
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return entries.where(is_number).select(*[c for c in events.columns if c != body], F.col("key").alias("label"),
                                           F.variant_get("value", "$", "double").alias("value"))


def with_previous(measures: DataFrame) -> DataFrame:
    """``measures`` with the value that the same dataset, partition and label had at the greatest smaller ``id``, and the
    change since. The log is cut into ranges of ids, so a dataset that is written all the time does not land in one task."""
    series = F.to_json(F.struct("asset_key", "partition", "label"), {"ignoreNullFields": "false"})
    rows = measures.withColumn("series", series)
    earlier = rows.select("series", "id", F.col("value").alias("previous_value"))
    return asof_previous(rows, earlier, "series", "id", "previous_value").withColumn(
        "change", F.col("value") - F.col("previous_value")).drop("series")


def asset_metadata_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric metadata of every dataset write and observation, with the change since the partition's last value."""
    events = described_events(spark, tables_dir, ("ASSET_MATERIALIZATION", "ASSET_OBSERVATION"), body=F.col("event"))
    return with_previous(numbers_of(events, "body")).select(
        F.col("id").alias("event_id"), "label", "asset_key", "partition", "timestamp", "value", "previous_value", "change")


def column_types(schema: Column) -> Column:
    """Map of column name to type from a JSON list of ``{name, type}``; null for anything but a list.

    The last entry of a name counts; entries without a name are left out.
    """
    entries = F.filter(F.from_json(F.when(schema.startswith("["), schema), "array<struct<name string, type string>>"),
                       lambda e: e["name"].isNotNull())
    names = F.transform(entries, lambda e: e["name"])
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["name"] == e["name"]))
    return F.map_from_entries(F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last))


def schema_changes(writes: DataFrame) -> DataFrame:
    """One row per column that differs between a write and the dataset's previous one: ADDED, REMOVED or RETYPED.

    ``writes`` has ``id``, ``asset_key`` and ``columns`` (name to type). A dataset's first write gives no rows.
    """
    earlier = writes.select("asset_key", "id", F.struct("id", "columns").alias("previous"))
    pairs = asof_previous(writes, earlier, "asset_key", "id", "previous").where(
        F.col("previous").isNotNull() & (F.to_json("columns") != F.to_json("previous.columns")))  # most writes change nothing
    names = F.array_union(F.map_keys("columns"), F.map_keys("previous.columns"))
    rows = pairs.withColumn("column_name", F.explode(names))
    new, old = F.map_contains_key("columns", F.col("column_name")), F.map_contains_key("previous.columns", F.col("column_name"))
    types = [F.try_element_at(F.col(c), F.col("column_name")) for c in ("previous.columns", "columns")]
    change = F.when(~old, "ADDED").when(~new, "REMOVED").when(~types[0].eqNullSafe(types[1]), "RETYPED")
    return rows.select("id", "column_name", "asset_key", F.col("previous.id").alias("previous_id"), change.alias("change"),
                       types[0].alias("old_type"), types[1].alias("new_type")).where("change is not null")


def dataset_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that a dataset gained, lost or retyped from one write to the next."""
    writes = described_events(spark, tables_dir, ("ASSET_MATERIALIZATION",),
                              columns=column_types(F.get_json_object("event", "$.metadata.schema")))
    found = schema_changes(writes.where("columns is not null").select("id", "asset_key", "columns"))
    return found.withColumnsRenamed({"id": "event_id", "previous_id": "previous_event_id"})
