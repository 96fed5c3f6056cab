"""Projections, filters, reshapes, sorts and per-group selections."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.ordering import with_row_index


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (``max_by`` of the whole row).

    ``max_by`` aggregates partially before the shuffle, so a key holding a large share of the rows
    costs one partial row per task, not a sort of its rows.
    """
    other = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*other), order_col).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def equalities(filters: Mapping[str, object] | None) -> Column:
    """AND of ``column = value``; a null never matches."""
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return cond


def select_where(df: DataFrame, columns: Sequence[str] | None = None,
                 filters: Mapping[str, object] | None = None,
                 order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Projection of the rows meeting every equality, optionally sorted."""
    out = df.where(equalities(filters))
    if columns:
        out = out.select(*columns)
    if order_by:
        out = out.orderBy(*_cols(order_by))
    return out


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column is true (null is not true)."""
    return df.where(F.coalesce(F.col(flag), F.lit(False)))


def fill_and_cast(df: DataFrame, columns: Sequence[str], fill: float = 0, to: str = "bigint") -> DataFrame:
    """Missing (null or NaN) becomes ``fill``; the cast truncates toward zero."""
    out = {}
    for c in columns:
        v = F.col(c)
        if dict(df.dtypes)[c] in ("double", "float"):
            v = F.nanvl(v, F.lit(fill).cast("double"))
        out[c] = F.coalesce(v, F.lit(fill)).cast(to)
    return df.withColumns(out)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from expressions in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, columns: Sequence[str], errors: str = "raise") -> DataFrame:
    """Drop columns; an unknown name fails unless ``errors='ignore'``."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown and errors != "ignore":
        raise KeyError(f"columns not found: {unknown}")
    return df.drop(*[c for c in columns if c in df.columns])


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the seed, the row's content and its copy number among identical
    rows, so it does not depend on how the data is partitioned; identical rows are counted once
    with a shuffle and re-expanded, each copy drawing its own number.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return copies.where(u < fraction).select(*cols)


def row_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index",
              drop: bool = False) -> DataFrame:
    """Dense zero-based row number in ``order`` (a reset index), computed without a global
    single-task window. With ``drop`` the number replaces nothing and is the first column."""
    out = with_row_index(df, order, name)
    return out.select(name, *df.columns)


def cluster_by(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Range-partition on a column into ``num_partitions`` and sort each partition by it."""
    return df.repartitionByRange(num_partitions, F.col(column)).sortWithinPartitions(column)


def snake_case(name: str) -> str:
    """CamelCase to snake_case: '_' before a capital starting a lower-case word (not at the start),
    then between a lower-case letter or digit and a capital, then lower case."""
    s = re.sub(r"(.)([A-Z][a-z]+)", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def normalize_names(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Rename every column to snake_case; two columns mapping to one name is an error."""
    if not enabled:
        return df
    new = [snake_case(c) for c in df.columns]
    if len(set(new)) != len(new):
        dupes = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"normalized column names collide: {dupes}")
    return df.toDF(*new)


def prepare_frame(df: DataFrame, drop: Sequence[str] | None = None, sample: tuple[float, int] | None = None,
                  index_order: Sequence[str] | None = None, cluster: tuple[str, int] | None = None,
                  normalize: bool = False) -> DataFrame:
    """The chained frame utilities, always applied in this order: drop columns, sample, number
    rows, range-cluster, normalize names."""
    out = df
    if drop:
        out = drop_columns(out, drop)
    if sample:
        out = sample_rows(out, sample[0], sample[1])
    if index_order:
        out = row_index(out, index_order)
    if cluster:
        out = cluster_by(out, cluster[0], cluster[1])
    return normalize_names(out, normalize)


TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def timestamps_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Timestamps (naive values are UTC) to text ``yyyy-MM-dd HH:mm:ss.ffffff +0000``."""
    return df.withColumns({
        c: F.when(F.col(c).isNotNull(), F.concat(F.date_format(F.col(c), TEXT_FORMAT), F.lit(" +0000")))
        for c in columns
    })


def text_to_timestamp(c: str | Column) -> Column:
    """Parse zoned text back to a naive UTC timestamp; null where it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    zoned = F.try_to_timestamp(c, F.lit(TEXT_FORMAT + " Z"))
    return zoned.cast("timestamp_ntz")


def text_columns_to_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each text column whose every non-null value parses; others stay text.

    One aggregate counts the unparsable values of all columns at once.
    """
    bad = df.agg(*[
        F.count_if(F.col(c).isNotNull() & text_to_timestamp(c).isNull()).alias(c) for c in columns
    ]).first()
    convert = [c for c in columns if bad[c] == 0]
    return df.withColumns({c: text_to_timestamp(c) for c in convert})


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column absent from a frame is null in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack_measures(df: DataFrame, measures: Mapping[str, str], keep: Sequence[str],
                   value: str = "qtd", label: str = "tipo") -> DataFrame:
    """Stack measure columns into one long column with a label, in one scan (nulls and repeats
    kept). ``measures`` maps each column to its label."""
    renamed = df.select(*keep, *[F.col(c).cast("double").alias(lbl) for c, lbl in measures.items()])
    return renamed.unpivot(list(keep), list(measures.values()), label, value)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global sort and limit; Spark keeps a k-row heap per task before the final merge."""
    return df.orderBy(*order).limit(k)


def keyset_page(df: DataFrame, key: str, cursor_rows: DataFrame | None, limit: int,
                descending: bool = True, filters: Mapping[str, object] | None = None) -> DataFrame:
    """The first ``limit`` rows after the cursor row in ``key`` order.

    ``cursor_rows`` holds the cursor's key value (one row, or none to start at the top).
    """
    out = df.where(equalities(filters))
    if cursor_rows is not None:
        cur = F.broadcast(cursor_rows.select(F.col(key).alias("_cursor")).limit(1))
        out = out.crossJoin(cur)
        cmp = F.col(key) < F.col("_cursor") if descending else F.col(key) > F.col("_cursor")
        out = out.where(cmp).drop("_cursor")
    order = F.col(key).desc() if descending else F.col(key).asc()
    return out.orderBy(order).limit(limit)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank", dense: bool = False, ties: bool = True) -> DataFrame:
    """Rows ranked within each group, keeping rank <= n.

    ``rank`` keeps ties; Spark plans a group limit before the shuffle, so a hot group is cut to
    its first rows on every task before it is exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    fn = F.dense_rank() if dense else (F.rank() if ties else F.row_number())
    return df.withColumn(rank_name, fn.over(w)).where(F.col(rank_name) <= n)


def rows_at_group_max(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """All rows equal to their group's maximum (ties kept).

    The maxima are aggregated (partially, per task) and joined back, instead of a window that would
    put each whole group in one task.
    """
    maxima = df.groupBy(*by).agg(F.max(value).alias("_max"))
    return (df.join(maxima, on=list(by), how="inner")
            .where(F.col(value) == F.col("_max")).drop("_max"))


def count_by(df: DataFrame, by: Sequence[str | Column], name: str = "n") -> DataFrame:
    return df.groupBy(*_cols(by)).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, key: str, value: str, run: str | None = None) -> DataFrame:
    """Per key, the sorted distinct non-null values (and optionally distinct ``run`` count).

    Distinct pairs are formed first, so the per-key arrays are built from deduplicated rows.
    """
    pairs = df.where(F.col(value).isNotNull()).select(key, value).distinct()
    values = pairs.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias("values"))
    keys = df.select(key).distinct()
    out = keys.join(values, key, "left").withColumn(
        "values", F.coalesce(F.col("values"), F.array().cast("array<string>")))
    if run:
        runs = df.groupBy(key).agg(F.count_distinct(run).alias("n_runs"))
        out = out.join(runs, key, "left")
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, position, row count, nulls and distinct non-null values.

    Values are stacked as text into one long table so all distinct counts share one aggregation
    instead of one expansion per column.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)
    ])).alias("cell")).select("cell.position", "cell.v")
    per_value = cells.groupBy("position", "v").agg(F.count(F.lit(1)).alias("c"))
    per_col = per_value.groupBy("position").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("v").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, c, types[c]) for i, c in enumerate(cols)], "position int, column_name string, data_type string")
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    out = names.join(per_col.drop("n_rows"), "position", "left").crossJoin(F.broadcast(total))
    return out.select(
        "column_name", "data_type", "position", F.col("_rows").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def filter_by_tags(rows: DataFrame, tags: DataFrame, wanted: Mapping[str, object],
                   id_col: str = "run_id", key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Rows carrying every requested tag; a list of values means any of them (exact match).

    One semi-join per requested key: a set intersection that never multiplies rows.
    """
    out = rows
    for key, value in wanted.items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        matching = tags.where((F.col(key_col) == key) & F.col(value_col).isin(values)).select(id_col)
        out = out.join(matching, on=id_col, how="left_semi")
    return out


def join_enrich(facts: DataFrame, labels: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join of facts to their labels."""
    return facts.join(labels, on=list(on), how="inner")
