"""Calendar and partition jobs over the dataset catalog, its lineage and the event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import json_key
from quarry.operators import history, partitions as P
from quarry.plans.common import catalog, current_runs, edges, events_once, materializations, read, visible
from quarry.plans.events import latest_materialization_per_partition
from quarry.session import cut_lineage

AS_OF = datetime(2024, 4, 1)
LABEL_ZONE = "Europe/Berlin"
CRONS = ["30 2 * * *", "0 14 * * 1-5"]
TIME_DEFS = ["daily", "hourly"]


def _time_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(spark, tables_dir).where(F.col("partitions_def").isin(TIME_DEFS))


def event_partition_labels(spark: SparkSession, tables_dir: str, tz: str = LABEL_ZONE) -> DataFrame:
    """Hourly, daily, Sunday-started weekly and monthly partition keys of every event in a zone."""
    ev = events_once(spark, tables_dir, normalize=False, columns=["id", "timestamp"])
    return P.label_partitions(ev, "timestamp", tz).select("id", "hour_key", "day_key", "week_key", "month_key")


def partition_calendar(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, end_offset: int = 0) -> DataFrame:
    """Complete windows of every daily or hourly dataset at ``as_of``."""
    return P.calendar(catalog(spark, tables_dir), as_of, end_offset).select(
        "asset_key", "partition_key", "window_start", "window_end")


def cron_window_labels(spark: SparkSession, tables_dir: str, crons: list[str] | None = None,
                       tz: str = LABEL_ZONE) -> DataFrame:
    """Each event's window between consecutive ticks of the union of cron schedules."""
    ev = events_once(spark, tables_dir, normalize=False, where=F.col("timestamp").isNotNull(),
                     columns=["id", "timestamp"])
    return P.label_cron_windows(ev, "timestamp", crons or CRONS, tz).select(
        "id", "window_key", "window_start", "window_end")


def partition_key_validation(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Written keys of daily and hourly datasets: parse, round trip and range checks."""
    keys = materializations(spark, tables_dir).where(F.col("partition").isNotNull()).select(
        "asset_key", "partition").distinct()
    defs = _time_datasets(spark, tables_dir).select("asset_key", "partitions_def", "partition_start", "timezone")
    checked = P.parse_keys(keys.join(defs, "asset_key"), as_of)
    return checked.select("asset_key", "partition", "valid",
                          F.when(F.col("window_start").isNotNull(), F.col("window_start")).alias("window_start"),
                          "window_end")


def multi_partition_keyspace(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """All date-times-region keys of two-dimensional datasets."""
    return P.multi_keys(catalog(spark, tables_dir), as_of).select("asset_key", "date", "region", "partition_key")


def written_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (dataset, partition) of visible writes."""
    writes = visible(materializations(spark, tables_dir), catalog(spark, tables_dir))
    return writes.where(F.col("partition").isNotNull()).select(
        "asset_key", F.col("partition").alias("partition_key")).distinct()


def missing_partitions(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Expected keys of each partitioned dataset that were never written."""
    expected = P.expected_keys(catalog(spark, tables_dir), read(spark, tables_dir, "dynamic_partitions"), as_of)
    return expected.join(written_keys(spark, tables_dir), ["asset_key", "partition_key"], "left_anti")


def _written_windows(spark: SparkSession, tables_dir: str, as_of: datetime) -> DataFrame:
    cal = P.calendar(catalog(spark, tables_dir), as_of)
    return cal.join(written_keys(spark, tables_dir), ["asset_key", "partition_key"], "left_semi")


def materialized_partition_ranges(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Maximal runs of consecutive written windows per daily or hourly dataset."""
    return P.key_ranges(_written_windows(spark, tables_dir, as_of), ["asset_key"]).select(
        "asset_key", "start_key", "end_key", "n_partitions")


def complete_through(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """End of the unbroken run of written windows from each dataset's first window."""
    runs = P.key_ranges(_written_windows(spark, tables_dir, as_of), ["asset_key"])
    first = runs.where(F.col("first_idx") == 0).select("asset_key", F.col("last_end").alias("complete_through"))
    datasets = _time_datasets(spark, tables_dir).select("asset_key")
    return datasets.join(first, "asset_key", "left")


def unfinished(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """FAILED and IN_PROGRESS partitions by the visible events (up to ``as_of``)."""
    ev = events_once(spark, tables_dir, where=F.col("event_type").isin(
        "ASSET_MATERIALIZATION_PLANNED", "ASSET_MATERIALIZATION") & F.col("partition").isNotNull())
    if as_of is not None:
        ev = ev.where(F.col("timestamp") <= P.ntz(as_of))
    return history.unfinished_partitions(visible(ev, catalog(spark, tables_dir)), current_runs(spark, tables_dir))


def failed_in_progress_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose latest planned write never landed, as FAILED or IN_PROGRESS."""
    return unfinished(spark, tables_dir)


def partition_status_ranges(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Disjoint runs of consecutive windows with one shown status each: MATERIALIZING beats FAILED
    beats MATERIALIZED."""
    cal = P.calendar(catalog(spark, tables_dir), as_of)
    written = written_keys(spark, tables_dir).withColumn("_w", F.lit(True))
    open_parts = unfinished(spark, tables_dir).select(
        "asset_key", F.col("partition").alias("partition_key"), F.col("status").alias("_u"))
    w = cal.join(written, ["asset_key", "partition_key"], "left").join(open_parts, ["asset_key", "partition_key"], "left")
    shown = (F.when(F.col("_u") == "IN_PROGRESS", "MATERIALIZING").when(F.col("_u") == "FAILED", "FAILED")
             .when(F.col("_w"), "MATERIALIZED"))
    statuses = w.withColumn("status", shown).where(F.col("status").isNotNull())
    return P.key_ranges(statuses, ["asset_key"], extra=["status"]).select("asset_key", "start_key", "end_key", "status")


def asset_partition_status_report(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per partitioned dataset: expected partitions and how many are materialized, failed, in
    progress or missing at ``as_of``."""
    expected = P.expected_keys(catalog(spark, tables_dir), read(spark, tables_dir, "dynamic_partitions"), as_of)
    writes = visible(materializations(spark, tables_dir), catalog(spark, tables_dir)).where(F.col("timestamp") <= P.ntz(as_of))
    written = writes.where(F.col("partition").isNotNull()).select(
        "asset_key", F.col("partition").alias("partition_key")).distinct().withColumn("_w", F.lit(True))
    open_parts = unfinished(spark, tables_dir, as_of).select(
        "asset_key", F.col("partition").alias("partition_key"), F.col("status").alias("_u"))
    keyed = expected.join(open_parts, ["asset_key", "partition_key"], "left").join(
        written, ["asset_key", "partition_key"], "left")
    status = (F.when(F.col("_u").isNotNull(), F.col("_u")).when(F.col("_w"), "MATERIALIZED").otherwise("MISSING"))
    s = keyed.withColumn("_s", status)
    datasets = catalog(spark, tables_dir).where(F.col("partitions_def").isNotNull()).select("asset_key")
    counts = s.groupBy("asset_key").agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count_if(F.col("_s") == "MATERIALIZED").alias("n_materialized"),
        F.count_if(F.col("_s") == "FAILED").alias("n_failed"),
        F.count_if(F.col("_s") == "IN_PROGRESS").alias("n_in_progress"),
        F.count_if(F.col("_s") == "MISSING").alias("n_missing"),
    )
    return datasets.join(counts, "asset_key", "left").fillna(0)  # a dataset may expect no partition yet


def _edges_with_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog(spark, tables_dir)
    e = edges(spark, tables_dir).select(json_key("parent_key").alias("parent_key"),
                                        json_key("child_key").alias("child_key"), "mapping").dropDuplicates(
        ["parent_key", "child_key"])
    pd = cat.select(F.col("asset_key").alias("parent_key"), F.col("partitions_def").alias("p_def"),
                    F.col("timezone").alias("p_tz"))
    cd = cat.select(F.col("asset_key").alias("child_key"), F.col("partitions_def").alias("c_def"),
                    F.col("timezone").alias("c_tz"))
    return e.join(pd, "parent_key", "left").join(cd, "child_key", "left")


_OFFSETS = r"time_window\(start_offset=(-?\d+),\s*end_offset=(-?\d+)\)"


LINK = ["parent_key", "child_key", "child_partition", "parent_partition"]


def _is_time_edge() -> Column:
    return F.coalesce(F.col("p_def").isin(TIME_DEFS) & F.col("c_def").isin(TIME_DEFS), F.lit(False))


def _maps(mapping: str) -> Column:
    return F.coalesce(F.col("mapping") == mapping, F.lit(False))


def _every_pair(e: DataFrame, keys: DataFrame) -> DataFrame:
    """All parent keys linked to all child keys; as many rows as the edges demand."""
    parent = keys.select(F.col("asset_key").alias("parent_key"), F.col("partition_key").alias("parent_partition"))
    child = keys.select(F.col("asset_key").alias("child_key"), F.col("partition_key").alias("child_partition"))
    return e.select("parent_key", "child_key").join(parent, "parent_key").join(child, "child_key").select(LINK)


def _time_links(e: DataFrame, cal: DataFrame) -> DataFrame:
    """Links of edges between time-partitioned datasets, but for those that link every key."""
    child = e.where(~_maps("all")).join(cal.select(
        F.col("asset_key").alias("child_key"), F.col("partition_key").alias("child_partition"),
        F.col("window_start").alias("c_start"), F.col("window_end").alias("c_end"), F.col("idx").alias("c_idx")), "child_key")
    parent = cal.select(F.col("asset_key").alias("parent_key"), F.col("partition_key").alias("parent_partition"),
                        F.col("window_start").alias("p_start"), F.col("window_end").alias("p_end"),
                        F.col("idx").alias("p_idx"))
    is_offset = F.coalesce(F.col("mapping").rlike(_OFFSETS), F.lit(False))
    overlap = P.overlapping_windows(child.where(~is_offset & ~_maps("last")), parent)
    newest = parent.groupBy("parent_key").agg(F.max_by("parent_partition", "p_idx").alias("parent_partition"))
    latest = child.where(_maps("last")).join(newest, "parent_key")
    # Offset mappings need equal schedules; the parent window k steps away starts k windows later.
    shifted = child.where(is_offset & (F.col("p_def") == F.col("c_def"))
                          & (F.coalesce("p_tz", F.lit("UTC")) == F.coalesce("c_tz", F.lit("UTC"))))
    shifted = shifted.withColumn("_k", F.explode(F.sequence(
        F.regexp_extract("mapping", _OFFSETS, 1).cast("int"), F.regexp_extract("mapping", _OFFSETS, 2).cast("int"))))
    zone = F.when(F.col("c_def") == "daily", F.coalesce("c_tz", F.lit("UTC"))).otherwise("UTC")
    step = F.when(F.col("c_def") == "daily", F.make_dt_interval(F.col("_k"))).otherwise(
        F.make_dt_interval(F.lit(0), F.col("_k")))
    target = shifted.withColumn("p_start", P.to_utc(P.to_local("c_start", zone) + step, zone)).select(
        "parent_key", "child_key", "child_partition", "p_start")
    by_offset = target.join(parent.select("parent_key", "p_start", "parent_partition"), ["parent_key", "p_start"])
    return overlap.select(LINK).unionByName(latest.select(LINK)).unionByName(by_offset.select(LINK)).distinct()


def time_partition_mapping(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Parent windows each child window depends on, for edges between time-partitioned datasets: overlapping
    windows by default, all of them (``all``), the latest (``last``), or the windows ``a..b`` steps away."""
    e = _edges_with_defs(spark, tables_dir).where(_is_time_edge())
    cal = P.calendar(catalog(spark, tables_dir), as_of)
    return _time_links(e, cal).unionByName(_every_pair(e.where(_maps("all")), cal))


def _keys_per_dataset(spark: SparkSession, tables_dir: str, as_of: datetime) -> DataFrame:
    cat = catalog(spark, tables_dir)
    expected = P.expected_keys(cat, read(spark, tables_dir, "dynamic_partitions"), as_of)
    unpartitioned = cat.where(F.col("partitions_def").isNull()).select(
        "asset_key", F.lit(None).cast("string").alias("partition_key"))
    return expected.unionByName(unpartitioned)


def _is_multi_edge() -> Column:
    multi_p, multi_c = F.col("p_def") == "multi:date|region", F.col("c_def") == "multi:date|region"
    other_ok_c = F.col("c_def").isin("daily", "static:region")
    other_ok_p = F.col("p_def").isin("daily", "static:region")
    return F.coalesce((multi_p & other_ok_c) | (multi_c & other_ok_p), F.lit(False))


def _links_every_key() -> Column:
    """An edge with mapping ``all`` or an unpartitioned side."""
    return _maps("all") | (~_is_multi_edge() & (F.col("p_def").isNull() | F.col("c_def").isNull()))


def _key_links(e: DataFrame, keys: DataFrame) -> DataFrame:
    """Links of edges that match keys, or the greatest parent key (``last``)."""
    pk = keys.select(F.col("asset_key").alias("parent_key"), F.col("partition_key").alias("parent_partition"))
    child = e.join(keys.select(F.col("asset_key").alias("child_key"), F.col("partition_key").alias("child_partition")), "child_key")
    last_parent = pk.groupBy("parent_key").agg(F.max("parent_partition").alias("parent_partition"))
    same = child.where(~_maps("last")).withColumn("parent_partition", F.col("child_partition"))
    return child.where(_maps("last")).join(last_parent, "parent_key").select(LINK).unionByName(
        same.join(pk, ["parent_key", "parent_partition"]).select(LINK))


def key_partition_mapping(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Links between partition keys under identity, ``all`` and ``last`` mappings, for edges not
    handled by the time or two-dimensional mappings."""
    e = _edges_with_defs(spark, tables_dir).where(~_is_time_edge() & ~_is_multi_edge())
    keys = _keys_per_dataset(spark, tables_dir, as_of)
    return _key_links(e.where(~_links_every_key()), keys).unionByName(_every_pair(e.where(_links_every_key()), keys))


def partition_graph(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How partitions depend on each other at ``as_of``: all partition keys (``asset_key``, ``partition_key``), the links
    between single keys, and the edges (``parent_key``, ``child_key``) of which every parent key has every child key
    below it. The last are not spelled out, as they would be the product of both sides."""
    e = cut_lineage(_edges_with_defs(spark, tables_dir))
    keys = cut_lineage(_keys_per_dataset(spark, tables_dir, as_of))
    one_by_one = e.where(~_links_every_key() & ~_is_multi_edge())
    links = _time_links(one_by_one.where(_is_time_edge()), P.calendar(catalog(spark, tables_dir), as_of)).unionByName(
        _key_links(one_by_one.where(~_is_time_edge()), keys)).unionByName(multi_partition_mapping(spark, tables_dir, as_of).select(LINK))
    return keys, cut_lineage(links), e.where(_links_every_key() & ~_is_multi_edge()).select("parent_key", "child_key")


#: Markets that the regions of a dataset roll up to, and the regions that the summary report needs.
REGION_MARKETS = {"emea": ["east"], "apac": ["east", "pacific"], "amer": ["west", "pacific"], "latam": ["west"]}
MARKETS = ["east", "west", "pacific"]
REPORT_REGIONS = ["amer", "emea"]


def needed_regions(mapping: dict[str, list[str]], markets: list[str], report: list[str]) -> dict[str, list[str]]:
    """For each child key, the parent keys it depends on. A key that neither side has is an error."""
    unknown = ({*mapping, *report} - set(P.STATIC_REGIONS)) | ({m for ms in mapping.values() for m in ms} - set(markets))
    if unknown:
        raise ValueError(f"mapping names unknown partition keys {sorted(unknown)}")
    return {m: sorted(r for r, ms in mapping.items() if m in ms) for m in markets} | {"report": sorted(report)}


def rollup_readiness(spark: SparkSession, tables_dir: str, mapping: dict[str, list[str]] | None = None) -> DataFrame:
    """Which market roll-ups of regional datasets, and the report over chosen regions, have all the
    partitions they need."""
    needs = needed_regions(mapping or REGION_MARKETS, MARKETS, REPORT_REGIONS)
    children = spark.createDataFrame(list(needs.items()), "child_partition string, needed array<string>")
    parents = catalog(spark, tables_dir).where(F.col("partitions_def") == "static:region").select("asset_key")
    wanted = parents.crossJoin(F.broadcast(children)).withColumn("partition", F.explode("needed"))  # a few children
    latest = latest_materialization_per_partition(spark, tables_dir).select("asset_key", "partition", "event_id")
    found = wanted.join(latest, ["asset_key", "partition"], "left").groupBy("asset_key", "child_partition", "needed").agg(
        F.array_sort(F.collect_set(F.when(F.col("event_id").isNotNull(), F.col("partition")))).alias("written"),
        F.max("event_id").alias("last_event_id"))
    return found.withColumn("ready", F.col("written") == F.col("needed"))


def multi_partition_mapping(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Links from two-dimensional keys ``d|r`` to a daily key ``d`` or a static key ``r``."""
    e = _edges_with_defs(spark, tables_dir).where(_is_multi_edge())
    keys = _keys_per_dataset(spark, tables_dir, as_of)
    multi_is_child = F.col("c_def") == "multi:date|region"
    mk = keys.select(F.col("asset_key").alias("_m"), F.col("partition_key").alias("_mkey"))
    ok = keys.select(F.col("asset_key").alias("_o"), F.col("partition_key").alias("_okey"))
    ends = e.select("parent_key", "child_key",
                    F.when(multi_is_child, F.col("child_key")).otherwise(F.col("parent_key")).alias("_m"),
                    F.when(multi_is_child, F.col("parent_key")).otherwise(F.col("child_key")).alias("_o"),
                    F.when(multi_is_child, F.col("p_def")).otherwise(F.col("c_def")).alias("_odef"),
                    multi_is_child.alias("_mc"))
    dim = F.when(F.col("_odef") == "daily", F.split("_mkey", r"\|")[0]).otherwise(F.split("_mkey", r"\|")[1])
    links = ends.join(mk, "_m").withColumn("_okey", dim).join(ok, ["_o", "_okey"])
    return links.select(
        "parent_key", "child_key",
        F.when(F.col("_mc"), F.col("_mkey")).otherwise(F.col("_okey")).alias("child_partition"),
        F.when(F.col("_mc"), F.col("_okey")).otherwise(F.col("_mkey")).alias("parent_partition"))


# Reference SQL (DuckDB, session zone UTC). Daily windows run between local midnights of the
# dataset's zone; hourly windows are UTC hours.

PARTITION_CALENDAR_SQL = """
WITH d AS (
  SELECT asset_key, coalesce(timezone, 'UTC') AS tz, CAST(partition_start + INTERVAL '23 hours 59 minutes 59.999999 seconds' AS DATE) AS first_day,
         CAST(timezone(coalesce(timezone, 'UTC'), TIMESTAMPTZ '2024-04-01 00:00:00+00') AS DATE) - 1 AS last_day
  FROM asset_keys WHERE partitions_def = 'daily'),
dd AS (SELECT asset_key, tz, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM d),
h AS (SELECT asset_key, unnest(generate_series(date_trunc('hour', partition_start + INTERVAL '59 minutes 59.999999 seconds'),
                                               TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS hr
      FROM asset_keys WHERE partitions_def = 'hourly')
SELECT asset_key, strftime(day, '%Y-%m-%d') AS partition_key,
       CAST(timezone('UTC', timezone(tz, CAST(day AS TIMESTAMP))) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', timezone(tz, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) AS TIMESTAMP) AS window_end
FROM dd
UNION ALL
SELECT asset_key, strftime(hr, '%Y-%m-%d-%H:00'), hr, hr + INTERVAL 1 HOUR FROM h
"""

EVENT_PARTITION_LABELS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, timestamp FROM event_logs),
l AS (SELECT id, CAST(timezone('Europe/Berlin', timezone('UTC', timestamp)) AS TIMESTAMP) AS t FROM e)
SELECT id, strftime(t, '%Y-%m-%d-%H:00') AS hour_key, strftime(t, '%Y-%m-%d') AS day_key,
       strftime(CAST(t AS DATE) - CAST(dayofweek(t) AS INTEGER), '%Y-%m-%d') AS week_key,
       strftime(date_trunc('month', t), '%Y-%m-%d') AS month_key
FROM l
"""


def partition_materialize(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, n_partitions: int = 7) -> DataFrame:
    """Materialize the last ``n_partitions`` daily partitions of the daily dataset with the most
    time-partitioned parent links: gather each child partition's mapped parent partitions' writes,
    summarise them with a user function, validate the result and replace exactly those partitions
    of the dataset's table."""
    from quarry.operators import quality as q, tables as T
    from quarry.operators.udf import apply_transform
    from quarry.plans.maintenance import scratch_schema

    links = time_partition_mapping(spark, tables_dir, as_of)
    cat = catalog(spark, tables_dir)
    daily = cat.where(F.col("partitions_def") == "daily").select(F.col("asset_key").alias("child_key"))
    ranked = links.join(daily, "child_key").groupBy("child_key").count().orderBy(F.desc("count"), "child_key")
    child = ranked.first()["child_key"]
    cal = P.calendar(cat.where(F.col("asset_key") == child), as_of)
    chosen = [r[0] for r in cal.orderBy(F.desc("idx")).limit(n_partitions).select("partition_key").collect()]
    wanted = links.where((F.col("child_key") == child) & F.col("child_partition").isin(chosen))
    writes = materializations(spark, tables_dir).select(
        F.col("asset_key").alias("parent_key"), F.col("partition").alias("parent_partition"), "id", "run_id")
    inputs = wanted.join(writes, ["parent_key", "parent_partition"], "left")

    def summarise(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("child_partition").alias("partition")).agg(
            F.count_distinct("parent_key", "parent_partition").alias("n_parent_partitions"),
            F.count("id").alias("n_parent_writes"), F.count_distinct("run_id").alias("n_parent_runs"))

    contract = [q.ColumnContract("partition", "string", non_nullable=True, unique=True, categories=chosen),
                q.ColumnContract("n_parent_writes", "integer", non_nullable=True, min_value=0)]
    result = apply_transform(inputs, summarise, output_contract=contract).withColumn("asset_key", F.lit(child))
    table = f"{scratch_schema(spark, 'materialize')}.dataset_partitions"
    rows = result.select("asset_key", "n_parent_partitions", "n_parent_writes", "n_parent_runs", "partition")
    T.replace_slices(spark, table, rows, "partition", chosen)
    T.replace_slices(spark, table, rows, "partition", chosen)
    return spark.table(table)


# Reference SQL pieces (DuckDB): the calendar with positions, and visible written keys.
_CALENDAR_IDX_SQL = f"""
  SELECT c.*, CAST(row_number() OVER (PARTITION BY asset_key ORDER BY window_start) - 1 AS INTEGER) AS idx
  FROM ({PARTITION_CALENDAR_SQL}) c
"""

_WRITTEN_SQL = r"""
  SELECT DISTINCT e.asset_key, e.partition AS partition_key{columns} FROM (
    SELECT DISTINCT ON (id) id, timestamp, partition,
           CASE WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
                ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
           END AS asset_key
    FROM event_logs WHERE event_type = 'ASSET_MATERIALIZATION') e
  LEFT JOIN asset_keys k ON k.asset_key = e.asset_key
  WHERE e.partition IS NOT NULL
    AND (k.wipe_timestamp IS NULL OR e.timestamp IS NULL OR e.timestamp > k.wipe_timestamp)
"""

_WRITTEN_KEYS_SQL = _WRITTEN_SQL.format(columns="")

MISSING_PARTITIONS_SQL = f"""
WITH exp AS (
  SELECT asset_key, partition_key FROM ({PARTITION_CALENDAR_SQL})
  UNION ALL
  SELECT asset_key, unnest(['emea', 'amer', 'apac', 'latam']) FROM asset_keys WHERE partitions_def = 'static:region'
  UNION ALL
  SELECT k.asset_key, d.partition FROM asset_keys k
  JOIN dynamic_partitions d ON d.partitions_def_name = split_part(k.partitions_def, ':', 2)
  WHERE k.partitions_def LIKE 'dynamic:%'),
w AS ({_WRITTEN_KEYS_SQL})
SELECT asset_key, partition_key FROM exp
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.asset_key = exp.asset_key AND w.partition_key = exp.partition_key)
"""

_WRITTEN_WINDOWS_SQL = f"""
  SELECT c.* FROM ({_CALENDAR_IDX_SQL}) c
  WHERE EXISTS (SELECT 1 FROM ({_WRITTEN_KEYS_SQL}) w WHERE w.asset_key = c.asset_key AND w.partition_key = c.partition_key)
"""

MATERIALIZED_PARTITION_RANGES_SQL = f"""
WITH w AS ({_WRITTEN_WINDOWS_SQL}),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY asset_key ORDER BY idx) AS grp FROM w)
SELECT asset_key, arg_min(partition_key, idx) AS start_key, arg_max(partition_key, idx) AS end_key,
       count(*) AS n_partitions
FROM g GROUP BY asset_key, grp
"""

COMPLETE_THROUGH_SQL = f"""
WITH w AS ({_WRITTEN_WINDOWS_SQL}),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY asset_key ORDER BY idx) AS grp FROM w),
r AS (SELECT asset_key, min(idx) AS first_idx, max(window_end) AS last_end FROM g GROUP BY asset_key, grp)
SELECT k.asset_key, r.last_end AS complete_through
FROM asset_keys k LEFT JOIN r ON r.asset_key = k.asset_key AND r.first_idx = 0
WHERE k.partitions_def IN ('daily', 'hourly')
"""

_ALL_WRITTEN_KEYS_SQL = r"""
  SELECT DISTINCT asset_key, partition AS partition_key FROM (
    SELECT DISTINCT ON (id) partition,
           CASE WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
                ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
           END AS asset_key
    FROM event_logs WHERE event_type = 'ASSET_MATERIALIZATION') WHERE partition IS NOT NULL
"""

PARTITION_KEY_VALIDATION_SQL = f"""
WITH w AS ({_ALL_WRITTEN_KEYS_SQL}),
k AS (SELECT w.asset_key, w.partition_key AS partition, a.partitions_def, a.partition_start,
             coalesce(a.timezone, 'UTC') AS tz
      FROM w JOIN asset_keys a USING (asset_key) WHERE a.partitions_def IN ('daily', 'hourly')),
p AS (SELECT *, CASE WHEN partitions_def = 'daily' THEN try_strptime(partition, '%Y-%m-%d')
                     ELSE try_strptime(partition, '%Y-%m-%d-%H:00') END AS ls FROM k),
q AS (SELECT *,
        CAST(timezone('UTC', timezone(tz, ls)) AS TIMESTAMP) AS ws,
        CASE WHEN partitions_def = 'daily' THEN CAST(timezone('UTC', timezone(tz, ls + INTERVAL 1 DAY)) AS TIMESTAMP)
             ELSE CAST(timezone('UTC', timezone(tz, ls)) AS TIMESTAMP) + INTERVAL 1 HOUR END AS we,
        CASE WHEN partitions_def = 'daily' THEN strftime(ls, '%Y-%m-%d') ELSE strftime(ls, '%Y-%m-%d-%H:00') END AS back
      FROM p)
SELECT asset_key, partition,
       coalesce(ls IS NOT NULL AND back = partition AND ls >= partition_start AND we <= TIMESTAMP '2024-04-01 00:00:00',
                false) AS valid,
       ws AS window_start, we AS window_end
FROM q
"""

TIME_PARTITION_MAPPING_SQL = f"""
WITH e AS (SELECT DISTINCT d.parent_key, d.child_key, d.mapping, p.partitions_def AS p_def, c.partitions_def AS c_def,
                  coalesce(p.timezone, 'UTC') AS p_tz, coalesce(c.timezone, 'UTC') AS c_tz
           FROM asset_deps d JOIN asset_keys p ON p.asset_key = d.parent_key JOIN asset_keys c ON c.asset_key = d.child_key
           WHERE p.partitions_def IN ('daily', 'hourly') AND c.partitions_def IN ('daily', 'hourly')),
cal AS ({PARTITION_CALENDAR_SQL}),
o AS (
  SELECT e.parent_key, e.child_key, cc.partition_key AS child_partition, pc.partition_key AS parent_partition
  FROM e JOIN cal cc ON cc.asset_key = e.child_key JOIN cal pc ON pc.asset_key = e.parent_key
       JOIN (SELECT asset_key, max(window_start) AS newest FROM cal GROUP BY asset_key) n ON n.asset_key = e.parent_key
  WHERE coalesce(e.mapping, '') NOT LIKE 'time_window(%'
    AND (e.mapping = 'all' OR e.mapping = 'last' AND pc.window_start = n.newest
         OR coalesce(e.mapping, '') NOT IN ('all', 'last')
            AND pc.window_start < cc.window_end AND pc.window_end > cc.window_start)),
s AS (
  SELECT e.parent_key, e.child_key, cc.partition_key AS child_partition,
         CAST(timezone('UTC', timezone(e.c_tz, CAST(timezone(e.c_tz, timezone('UTC', cc.window_start)) AS TIMESTAMP)
              + CASE WHEN e.c_def = 'daily' THEN k * INTERVAL 1 DAY ELSE k * INTERVAL 1 HOUR END)) AS TIMESTAMP) AS p_start
  FROM e JOIN cal cc ON cc.asset_key = e.child_key,
       range(CAST(regexp_extract(e.mapping, 'start_offset=(-?[0-9]+)', 1) AS INTEGER),
             CAST(regexp_extract(e.mapping, 'end_offset=(-?[0-9]+)', 1) AS INTEGER) + 1) t(k)
  WHERE e.mapping LIKE 'time_window(%' AND e.p_def = e.c_def AND e.p_tz = e.c_tz)
SELECT DISTINCT * FROM (
  SELECT * FROM o
  UNION ALL
  SELECT s.parent_key, s.child_key, s.child_partition, pc.partition_key
  FROM s JOIN cal pc ON pc.asset_key = s.parent_key AND pc.window_start = s.p_start)
"""

_UNFINISHED_SQL = r"""
  WITH a AS (
    SELECT DISTINCT ON (id) id, run_id, event_type, partition, timestamp,
           CASE WHEN asset_key LIKE '[%' AND try_cast(asset_key AS VARCHAR[]) IS NOT NULL
                THEN to_json(CAST(json(asset_key) AS VARCHAR[]))::VARCHAR
                ELSE to_json(list_filter(regexp_split_to_array(asset_key, '[^A-Za-z0-9_]+'), lambda x: x <> ''))::VARCHAR
           END AS asset_key
    FROM event_logs WHERE partition IS NOT NULL {cond}),
  e AS (SELECT a.* FROM a LEFT JOIN asset_keys k USING (asset_key)
        WHERE k.wipe_timestamp IS NULL OR a.timestamp IS NULL OR a.timestamp > k.wipe_timestamp),
  p AS (SELECT asset_key, partition, arg_max(run_id, id) AS run_id, max(id) AS id FROM e
        WHERE event_type = 'ASSET_MATERIALIZATION_PLANNED' GROUP BY ALL),
  m AS (SELECT asset_key, partition, arg_max(run_id, id) AS run_id, max(id) AS id FROM e
        WHERE event_type = 'ASSET_MATERIALIZATION' GROUP BY ALL),
  r AS (SELECT run_id, arg_max(status, update_timestamp) AS status FROM run_updates GROUP BY run_id),
  u AS (SELECT p.* FROM p LEFT JOIN m USING (asset_key, partition)
        WHERE NOT coalesce(m.run_id = p.run_id, false))
  SELECT u.asset_key, u.partition AS partition_key, u.run_id,
         CASE WHEN r.status = 'FAILURE' THEN 'FAILED' ELSE 'IN_PROGRESS' END AS status
  FROM u LEFT JOIN r USING (run_id) WHERE coalesce(r.status, '') NOT IN ('SUCCESS', 'CANCELED')
"""

FAILED_IN_PROGRESS_PARTITIONS_SQL = f"""
SELECT asset_key, partition_key AS partition, status, run_id FROM ({_UNFINISHED_SQL.format(cond="")})
"""

PARTITION_STATUS_RANGES_SQL = f"""
WITH c AS ({_CALENDAR_IDX_SQL}),
w AS ({_WRITTEN_KEYS_SQL}),
u AS ({_UNFINISHED_SQL.format(cond="")}),
s AS (
  SELECT c.asset_key, c.partition_key, c.idx,
         CASE WHEN u.status = 'IN_PROGRESS' THEN 'MATERIALIZING' WHEN u.status = 'FAILED' THEN 'FAILED'
              WHEN w.asset_key IS NOT NULL THEN 'MATERIALIZED' END AS status
  FROM c LEFT JOIN w ON w.asset_key = c.asset_key AND w.partition_key = c.partition_key
         LEFT JOIN u ON u.asset_key = c.asset_key AND u.partition_key = c.partition_key),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY asset_key, status ORDER BY idx) AS grp FROM s
      WHERE status IS NOT NULL)
SELECT asset_key, arg_min(partition_key, idx) AS start_key, arg_max(partition_key, idx) AS end_key, status
FROM g GROUP BY asset_key, status, grp
"""

ASSET_PARTITION_STATUS_REPORT_SQL = rf"""
WITH exp AS (
  SELECT asset_key, partition_key FROM ({PARTITION_CALENDAR_SQL})
  UNION ALL
  SELECT asset_key, unnest(['emea', 'amer', 'apac', 'latam']) FROM asset_keys WHERE partitions_def = 'static:region'
  UNION ALL
  SELECT k.asset_key, d.partition FROM asset_keys k
  JOIN dynamic_partitions d ON d.partitions_def_name = split_part(k.partitions_def, ':', 2)
  WHERE k.partitions_def LIKE 'dynamic:%'),
u AS ({_UNFINISHED_SQL.format(cond="AND timestamp <= TIMESTAMP '2024-04-01 00:00:00'")}),
w AS (SELECT DISTINCT asset_key, partition_key FROM ({_WRITTEN_SQL.format(columns=", timestamp")}) WHERE timestamp <= TIMESTAMP '2024-04-01 00:00:00'),
s AS (
  SELECT exp.asset_key, CASE WHEN u.status IS NOT NULL THEN u.status WHEN w.asset_key IS NOT NULL THEN 'MATERIALIZED'
                            ELSE 'MISSING' END AS st
  FROM exp LEFT JOIN u ON u.asset_key = exp.asset_key AND u.partition_key = exp.partition_key
           LEFT JOIN w ON w.asset_key = exp.asset_key AND w.partition_key = exp.partition_key)
SELECT asset_key, count(*) AS n_expected, count(*) FILTER (WHERE st = 'MATERIALIZED') AS n_materialized,
       count(*) FILTER (WHERE st = 'FAILED') AS n_failed, count(*) FILTER (WHERE st = 'IN_PROGRESS') AS n_in_progress,
       count(*) FILTER (WHERE st = 'MISSING') AS n_missing
FROM s GROUP BY asset_key
"""

KEY_PARTITION_MAPPING_SQL = f"""
WITH keys AS (
  SELECT asset_key, partition_key FROM ({PARTITION_CALENDAR_SQL})
  UNION ALL
  SELECT asset_key, unnest(['emea', 'amer', 'apac', 'latam']) FROM asset_keys WHERE partitions_def = 'static:region'
  UNION ALL
  SELECT k.asset_key, d.partition FROM asset_keys k
  JOIN dynamic_partitions d ON d.partitions_def_name = split_part(k.partitions_def, ':', 2)
  WHERE k.partitions_def LIKE 'dynamic:%'
  UNION ALL
  SELECT asset_key, NULL FROM asset_keys WHERE partitions_def IS NULL),
e AS (
  SELECT d.parent_key, d.child_key, any_value(d.mapping) AS mapping, any_value(p.partitions_def) AS p_def,
         any_value(c.partitions_def) AS c_def
  FROM asset_deps d LEFT JOIN asset_keys p ON p.asset_key = d.parent_key LEFT JOIN asset_keys c ON c.asset_key = d.child_key
  GROUP BY d.parent_key, d.child_key),
f AS (
  SELECT *, coalesce(mapping = 'all', false) OR p_def IS NULL OR c_def IS NULL AS every,
         coalesce(mapping = 'last', false) AS last FROM e
  WHERE NOT coalesce(p_def IN ('daily', 'hourly') AND c_def IN ('daily', 'hourly'), false)
    AND NOT coalesce((p_def = 'multi:date|region' AND c_def IN ('daily', 'static:region'))
                     OR (c_def = 'multi:date|region' AND p_def IN ('daily', 'static:region')), false))
SELECT DISTINCT * FROM (
  SELECT f.parent_key, f.child_key, ck.partition_key AS child_partition, pk.partition_key AS parent_partition
  FROM f JOIN keys pk ON pk.asset_key = f.parent_key JOIN keys ck ON ck.asset_key = f.child_key WHERE f.every
  UNION ALL
  SELECT f.parent_key, f.child_key, ck.partition_key, (SELECT max(partition_key) FROM keys WHERE asset_key = f.parent_key)
  FROM f JOIN keys ck ON ck.asset_key = f.child_key
  WHERE NOT f.every AND f.last AND EXISTS (SELECT 1 FROM keys WHERE asset_key = f.parent_key)
  UNION ALL
  SELECT f.parent_key, f.child_key, ck.partition_key, pk.partition_key
  FROM f JOIN keys ck ON ck.asset_key = f.child_key JOIN keys pk ON pk.asset_key = f.parent_key
   AND pk.partition_key = ck.partition_key
  WHERE NOT f.every AND NOT f.last)
"""
