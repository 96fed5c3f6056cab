"""User functions: checked table transforms, per-group functions and Python predicates.

Python runs only inside tasks, on Arrow batches (``applyInPandas``, ``mapInPandas``,
``mapInArrow``, ``pandas_udf``); Spark partitions and shuffles the work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from quarry.operators import quality as q
from quarry.session import ship_package


def apply_transform(df: DataFrame, fn: Callable[[DataFrame], DataFrame],
                    input_contract: Sequence[q.ColumnContract] = (),
                    output_contract: Sequence[q.ColumnContract] = ()) -> DataFrame:
    """Apply a user table function between two contract checks; a failing check stops the job."""
    if input_contract:
        q.enforce(q.check_contract(df, input_contract), True)
    out = df.transform(fn)
    if output_contract:
        q.enforce(q.check_contract(out, output_contract), True)
    return out


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: StructType | str, combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
               partial_schema: StructType | str | None = None, max_group_rows: int = 100_000,
               salt_on: Sequence[str] | None = None, arrays: bool = False) -> DataFrame:
    """Split by key, apply ``fn`` to each part, gather.

    Without ``combine`` each whole group goes to ``fn`` in one call. With ``combine`` the function
    is decomposable: ``fn`` summarises any part of a group into ``partial_schema`` rows and
    ``combine`` merges a group's partial rows into the result. Every group is then cut into
    sub-groups of about ``max_group_rows`` (by a hash of ``salt_on`` columns), summarised on many
    tasks and combined, so a key holding a large share of the rows never lands whole in one task.
    Rows without a key then belong to no group.

    A frame for every part costs some milliseconds, which many small groups do not repay. With
    ``arrays`` the functions are called for every part too, but get its columns other than the keys
    as a dict of NumPy arrays, and return one tuple: the values of the result's columns after the keys.
    """
    ship_package(df.sparkSession)

    def each(rows: DataFrame, by: Sequence[str], fn: Callable, schema: StructType | str) -> DataFrame:
        if arrays:
            return _each_part(rows, by, keys, fn, schema)
        call = fn if by == keys else lambda pdf: fn(pdf.drop(columns=["_salt"]))
        return rows.groupBy(*by).applyInPandas(call, schema)

    if combine is None:
        return each(df, keys, fn, schema)
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_group_rows)
    # Each large group has many rows, so there are few of them.
    keyed = df.where(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]))
    sized = keyed.join(F.broadcast(large), list(keys), "left")
    n_parts = F.coalesce(F.ceil(F.col("_rows") / F.lit(max_group_rows)), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_on or df.columns)]), n_parts)
    partial = each(sized.withColumn("_salt", salt).drop("_rows"), [*keys, "_salt"], fn, partial_schema or schema)
    return each(partial, keys, combine, schema)


def _each_part(df: DataFrame, by: Sequence[str], keys: Sequence[str], fn: Callable[[dict[str, np.ndarray]], tuple],
               schema: StructType | str) -> DataFrame:
    """One row for each group of equal ``by``: its ``keys`` and what ``fn`` makes of its other columns.

    Groups come sorted, many to an Arrow batch; a task holds one batch and the group that it ends in.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [c for c in df.columns if c not in by]

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        out = to_arrow_schema(schema)

        def results(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
            columns = {c: rows.column(c).to_numpy() for c in names}
            made = [fn({c: v[a:b] for c, v in columns.items()}) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            found = [rows.column(k).take(pa.array(bounds[:-1])).combine_chunks() for k in keys]
            found += [pa.array(v, type=f.type, from_pandas=True) for v, f in zip(zip(*made), list(out)[len(keys):])]
            return pa.RecordBatch.from_arrays([v.cast(f.type) for v, f in zip(found, out)], names=out.names)

        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = pa.Table.from_batches([*[b.slice(b.num_rows - 1) for b in held[-1:]], batch])
            starts = _starts(ends, by)[1:] - len(held[-1:])
            if len(starts):
                rows = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
                before = rows.num_rows - int(starts[-1])
                yield results(rows, np.concatenate([[0], starts + before]))
                held = []
            held.append(batch.slice(starts[-1] if len(starts) else 0))
        if held:
            rows = pa.Table.from_batches(held)
            yield results(rows, np.array([0, rows.num_rows]))

    return df.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def _starts(rows: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Places at which a row differs from the one before in ``by``, and 0. A null equals a null."""
    new = np.zeros(rows.num_rows, dtype=bool)
    new[0] = True
    for c in by:
        code = rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= code[1:] != code[:-1]
    return np.flatnonzero(new)


def value_predicate(fn: Callable[[pd.Series], pd.Series]) -> Callable[[Column], Column]:
    """Wrap a vectorised per-value Python predicate as a Column function (scalar pandas UDF).
    The predicate returns a boolean Series; missing input should map to missing output."""
    @F.pandas_udf(BooleanType())
    def check(s: pd.Series) -> pd.Series:
        return fn(s).astype("boolean")
    return check


def column_predicate(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Evaluate a Python predicate that must hold for the whole column: each task counts the failed
    values of its Arrow batches, so the column never gathers in one place and the count does not
    depend on the partitioning. Missing verdicts pass. Returns one row ``(n_failed, success)``."""
    ship_package(df.sparkSession)
    schema = StructType([StructField("failed", LongType())])

    def per_batch(batches):
        for pdf in batches:
            yield pd.DataFrame({"failed": [int((~fn(pdf[column]).astype("boolean").fillna(True)).sum())]})

    parts = df.select(column).mapInPandas(per_batch, schema)
    n_failed = F.coalesce(F.sum("failed"), F.lit(0))
    return parts.agg(n_failed.alias("n_failed"), (n_failed == 0).alias("success"))


class ColumnRule(Protocol):
    """A caller's rule over whole columns, in parts: no task ever holds a column.

    ``part`` sums up some rows, ``merge`` two such sums in any order, and ``verdict`` judges the sum of all rows. Sums
    should stay small, for example a total and a count for a mean, or counts by value for a distribution.
    """

    schema: str

    def part(self, rows: pd.DataFrame) -> object: ...

    def merge(self, one: object, other: object) -> object: ...

    def verdict(self, whole: object) -> pd.DataFrame: ...


#: Sums that one task merges at a time.
MERGED_AT_ONCE = 256


def judge_columns(df: DataFrame, rule: ColumnRule, by: str) -> DataFrame:
    """The verdict of a rule for the rows of each value of ``by``, under that value.

    Every task keeps one sum per value of ``by``. The sums are merged in two steps, so that their number does not burden
    the last one. A value without rows has no verdict.
    """
    ship_package(df.sparkSession)
    key = df.schema[by]
    sums = StructType([key, StructField("part", LongType()), StructField("whole", BinaryType())])

    def summed(batches):
        held = {}
        for rows in batches:
            for value, own in rows.groupby(by, dropna=False, sort=False):
                value = None if pd.isna(value) else value
                found = rule.part(own)
                held[value] = rule.merge(held[value], found) if value in held else found
        part = TaskContext.get().partitionId() // MERGED_AT_ONCE
        yield pd.DataFrame([(value, part, cloudpickle.dumps(x)) for value, x in held.items()], columns=sums.names)

    def merged(rows):
        whole = reduce(rule.merge, map(cloudpickle.loads, rows["whole"]))
        return pd.DataFrame([(rows[by].iloc[0], rows["part"].iloc[0], cloudpickle.dumps(whole))], columns=sums.names)

    def judged(rows):
        out = rule.verdict(reduce(rule.merge, map(cloudpickle.loads, rows["whole"])))
        out.insert(0, by, rows[by].iloc[0])
        return out

    few = df.mapInPandas(summed, sums).groupBy(by, "part").applyInPandas(merged, sums)
    return few.groupBy(by).applyInPandas(judged, f"`{by}` {key.dataType.simpleString()}, {rule.schema}")
