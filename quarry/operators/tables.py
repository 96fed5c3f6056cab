"""Catalog tables: idempotent DDL, views, stored (materialized) summaries, inserts aligned by
name, deletes and updates as staged rewrites, partition-slice replacement, incremental syncs,
upserts and versioned (SCD2) history.

Parquet tables have no row-level DML, so every change is expressed as "compute the new contents,
then overwrite": whole tables for small ones, only the touched partitions for partitioned ones.
When the new contents are read from the table being replaced, they are first cut from it with a
reliable checkpoint, so the overwrite never reads what it deletes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.frames import equalities, latest_per_key
from quarry.session import cut_lineage, work_dir

QUERY_PROPERTY = "quarry.query"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(schema)}{loc}")


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema and, cascading, everything in it."""
    spark.sql(f"DROP DATABASE IF EXISTS {_q(schema)} CASCADE")


def schema_exists(spark: SparkSession, schema: str) -> bool:
    return spark.catalog.databaseExists(schema)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(spark: SparkSession, table: str, columns: Mapping[str, str],
                 partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Create a table if it does not exist; ``columns`` maps names to Spark SQL types."""
    cols = ", ".join(f"`{n}` {t}" for n, t in columns.items())
    part = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(table)} ({cols}) USING {fmt}{part}")


def create_table_like(spark: SparkSession, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Create a table with the schema of ``df`` (partition columns last) if it does not exist."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name not in partition_by}
    fields.update({p: df.schema[p].dataType.simpleString() for p in partition_by})
    create_table(spark, table, fields, partition_by)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_q(table)}")


def truncate_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {_q(table)}")


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """A named query that follows its inputs."""
    spark.sql(f"CREATE OR REPLACE VIEW {_q(name)} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {_q(name)}")


def create_materialized_view(spark: SparkSession, name: str, query: str) -> None:
    """A stored result of ``query``, kept with the query text, stale until refreshed."""
    escaped = query.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_q(name)} USING parquet TBLPROPERTIES ('{QUERY_PROPERTY}' = '{escaped}') AS {query}")


def refresh_materialized_view(spark: SparkSession, name: str) -> None:
    """Replace the stored rows with a fresh run of the stored query."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_q(name)}").collect()}
    spark.sql(f"INSERT OVERWRITE TABLE {_q(name)} {props[QUERY_PROPERTY]}")


def drop_materialized_view(spark: SparkSession, name: str) -> None:
    drop_table(spark, name)


def align_to(df: DataFrame, target_schema) -> DataFrame:
    """Columns of the target in its order, matched by name and cast to its types; columns the
    input lacks are null. Unknown input columns are an error."""
    names = [f.name for f in target_schema.fields]
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise ValueError(f"columns not in the target: {extra}")
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target_schema.fields])


def insert_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows by column name; omitted columns become null, values take the table's types."""
    align_to(df, spark.table(table).schema).write.insertInto(table)


def rewrite(spark: SparkSession, table: str, new_contents: DataFrame) -> None:
    """Replace the whole table with ``new_contents`` (which may be read from it)."""
    staged = cut_lineage(align_to(new_contents, spark.table(table).schema))
    staged.write.insertInto(table, overwrite=True)


def swap_contents(spark: SparkSession, table: str, new_contents: DataFrame) -> None:
    """Write ``new_contents`` to a fresh folder, then point the table there in one step of the catalog.

    A stop at any moment leaves the table either as it was or complete. The old files stay where they are, so running
    readers keep working; removing them later is up to the owner of the storage. Not for partitioned tables.
    """
    path = work_dir(spark, table.split(".")[-1])
    align_to(new_contents, spark.table(table).schema).write.mode("overwrite").parquet(path)
    spark.sql(f"ALTER TABLE {_q(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def delete_where(spark: SparkSession, table: str, condition: Column) -> None:
    """Delete the rows where the condition is true; a null condition deletes nothing."""
    rewrite(spark, table, spark.table(table).where(~F.coalesce(condition, F.lit(False))))


def update_where(spark: SparkSession, table: str, filters: Mapping[str, object], values: Mapping[str, object]) -> None:
    """Set constant values on the rows matching every equality (evaluated on the old values)."""
    df = spark.table(table)
    hit = equalities(filters)
    new = df.select(*[
        (F.when(hit, F.lit(values[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
        for c in df.columns])
    rewrite(spark, table, new)


def replace_slices(spark: SparkSession, table: str, rows: DataFrame, partition_col: str,
                   slice_values: Sequence) -> None:
    """Idempotently replace chosen partitions of a partitioned table: rows of the chosen values are
    written with a dynamic overwrite (only those partitions change), and chosen values without rows
    are emptied. Rows outside the chosen values are rejected."""
    values = list(slice_values)
    if not values:
        return
    typ = rows.schema[partition_col].dataType
    rows = cut_lineage(rows)  # computed once, for the check and for the table
    outside = rows.where(~F.col(partition_col).isin([F.lit(v).cast(typ) for v in values])).limit(1).count()
    if outside:
        raise ValueError(f"rows outside the replaced {partition_col} values")
    create_table_like(spark, table, rows, [partition_col])
    staged = align_to(rows, spark.table(table).schema)
    present = {r[0] for r in staged.select(partition_col).distinct().collect()}
    if present:
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            staged.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(key, before)
    for v in values:
        if v not in present and str(v) not in {str(p) for p in present}:
            spark.sql(f"ALTER TABLE {_q(table)} DROP IF EXISTS PARTITION (`{partition_col}` = '{v}')")


def incremental_append(spark: SparkSession, target: str, source: DataFrame, cursor_field: str) -> int:
    """Append the source rows whose cursor is past the target's greatest cursor (all rows when the
    target is empty). Returns the number of rows appended."""
    cursor = spark.table(target).agg(F.max(cursor_field)).first()[0]
    new = source if cursor is None else source.where(F.col(cursor_field) > F.lit(cursor))
    new = cut_lineage(align_to(new, spark.table(target).schema))
    n = new.count()
    if n:
        new.write.insertInto(target)
    return n


def full_refresh_append(spark: SparkSession, target: str, source: DataFrame) -> None:
    align_to(source, spark.table(target).schema).write.insertInto(target)


def full_refresh_overwrite(spark: SparkSession, target: str, source: DataFrame) -> None:
    rewrite(spark, target, source)


#: Partition column of tables that are changed by key, and the property that keeps how many parts there are.
KEY_PART, PARTS_PROPERTY = "key_part", "quarry.key_parts"


def create_keyed_table(spark: SparkSession, table: str, like: DataFrame, parts: int) -> None:
    """Create a table with the columns of ``like`` in ``parts`` parts by the hash of a key, if it does not exist."""
    if not table_exists(spark, table):
        create_table_like(spark, table, like.withColumn(KEY_PART, F.lit(0)), [KEY_PART])
        spark.sql(f"ALTER TABLE {_q(table)} SET TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")


def by_key_part(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[int]]:
    """``rows`` with the part of ``table`` that each belongs to, and the parts that occur."""
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {_q(table)} ('{PARTS_PROPERTY}')").first()["value"])
    dealt = cut_lineage(rows.withColumn(KEY_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")))
    return dealt, sorted(r[0] for r in dealt.select(KEY_PART).distinct().collect())


def upsert_latest(spark: SparkSession, current: str, history: str, batch: DataFrame,
                  keys: Sequence[str], order: str, parts: int = 64) -> None:
    """Merge a change batch into a current table (newest row per key by ``order``) and append its
    rows not yet in the history table. Replaying batches, in any split or order, is idempotent.

    Both tables are split into ``parts`` by the hash of the key. Only the parts that hold keys of the batch are read
    and replaced, so a small batch leaves most of a large table alone.
    """
    for table in (current, history):
        create_keyed_table(spark, table, batch, parts)
    rows, touched = by_key_part(spark, current, batch.distinct(), keys)
    new, old = rows.alias("new"), spark.table(history).where(F.col(KEY_PART).isin(touched)).alias("old")
    same = F.lit(True)
    for c in rows.columns:
        same = same & F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`"))  # a null equals a null
    insert_rows(spark, history, cut_lineage(new.join(old, same, "left_anti")))
    stored = spark.table(current).where(F.col(KEY_PART).isin(touched))
    replace_slices(spark, current, latest_per_key(stored.unionByName(rows), [*keys, KEY_PART], order), KEY_PART, touched)


def scd2_versions(changes: DataFrame, key: str, order: str, tracked: Sequence[str]) -> DataFrame:
    """Versions of each key: a row opens a version when its tracked values differ from the previous
    row's (null equals null); each version is valid until the next one opens."""
    rows = changes.select(key, order, *tracked).distinct()
    w = Window.partitionBy(key).orderBy(order)
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    first = F.row_number().over(w) == 1
    opened = rows.withColumn("_open", first | ~F.coalesce(same, F.lit(False))).where(F.col("_open"))
    nxt = F.lead(order).over(Window.partitionBy(key).orderBy(order))
    return opened.select(key, *tracked, F.col(order).alias("valid_from"), nxt.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def scd2_apply(spark: SparkSession, table: str, changes: DataFrame, key: str, order: str, tracked: Sequence[str],
               parts: int = 64) -> None:
    """Apply a batch of changes to a stored snapshot table: a key whose tracked values changed has its version closed and
    a new one inserted. A change that comes late splits the version that it falls into; one seen before changes nothing.

    The table is split into ``parts`` by the hash of the key, and only parts with keys of the batch are replaced.
    """
    changes = changes.select(key, order, *tracked)
    create_keyed_table(spark, table, scd2_versions(changes, key, order, tracked), parts)
    rows, touched = by_key_part(spark, table, changes, [key])
    stored = spark.table(table).where(F.col(KEY_PART).isin(touched))
    keys = rows.select(key).distinct()
    known = stored.join(keys, key, "left_semi").select(key, F.col("valid_from").alias(order), *tracked, KEY_PART)
    versions = scd2_versions(known.unionByName(rows), key, order, [*tracked, KEY_PART])  # the part of a key never changes
    replace_slices(spark, table, stored.join(keys, key, "left_anti").unionByName(versions), KEY_PART, touched)


def data_test(spark: SparkSession, query: str) -> tuple[DataFrame, bool]:
    """A SQL data test: the query's rows are the failures; it passes when there are none."""
    rows = spark.sql(query)
    return rows, rows.limit(1).count() == 0


def run_models(spark: SparkSession, models: Mapping[str, str], depends_on: Mapping[str, Sequence[str]],
               materialize: Mapping[str, str] | None = None) -> list[str]:
    """Run SQL models in dependency order; each becomes a temporary view (or, when ``materialize``
    names a table for it, a table) that later models read by name. Returns the order used."""
    order, seen, visiting = [], set(), set()

    def visit(n: str) -> None:
        if n in seen:
            return
        if n in visiting:
            raise ValueError(f"model dependency cycle at {n}")
        visiting.add(n)
        for d in depends_on.get(n, ()):
            if d not in models:
                raise KeyError(f"{n} depends on unknown model {d}")
            visit(d)
        visiting.discard(n)
        seen.add(n)
        order.append(n)

    for name in models:
        visit(name)
    for name in order:
        df = spark.sql(models[name])
        target = (materialize or {}).get(name)
        if target:
            df.write.mode("overwrite").saveAsTable(target)
            spark.table(target).createOrReplaceTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return order


def register_keys(spark: SparkSession, registry: str, offered: DataFrame, keys: Sequence[str]) -> int:
    """Append only the offered keys the registry does not hold yet (exact comparison), with the
    offered row's other columns; repeats within the offer keep their earliest row. Returns the
    number of keys added; offering the same keys again adds nothing."""
    cols = offered.columns
    other = [c for c in cols if c not in keys]
    first = offered.groupBy(*keys).agg(F.min_by(F.struct(*other), F.struct(*other)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in other]) if other else offered.select(*keys).distinct()
    if not spark.catalog.tableExists(registry):
        first.limit(0).write.saveAsTable(registry)
    new = cut_lineage(first.join(spark.table(registry).select(*keys), list(keys), "left_anti").select(*cols))
    n = new.count()
    if n:
        align_to(new, spark.table(registry).schema).write.insertInto(registry)
    return n


def remove_keys(spark: SparkSession, registry: str, unwanted: DataFrame, keys: Sequence[str]) -> int:
    """Remove keys from a registry (exact comparison) and return how many went. Keys that are not
    registered change nothing; a removed key can be registered again."""
    stored = spark.table(registry)
    gone = stored.join(unwanted.select(*keys).distinct(), list(keys), "left_semi").count()
    if gone:
        rewrite(spark, registry, stored.join(unwanted.select(*keys).distinct(), list(keys), "left_anti"))
    return gone
