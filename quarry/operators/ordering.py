"""Global order without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task. Here the rows are
range-partitioned on the order key instead, each partition is sorted and numbered locally, and the
per-partition totals (one small row per partition) give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.session import cut_lineage, ship_package

#: Column with the number of the range that a row was dealt to.
PARTITION = "_quarry_pid"


def range_sorted(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` in ranges of ``order``, sorted, with the number of each row's range."""
    # Without a number, the session's shuffle partitions apply, which are set to suit the data.
    ranged = df.repartitionByRange(*([num_partitions] if num_partitions else []), *order).sortWithinPartitions(*order)
    # Materialise once so partition ids and their contents are fixed for both passes below.
    return cut_lineage(ranged.withColumn(PARTITION, F.spark_partition_id()))


def _offsets(counts: list[tuple[int, int]]) -> Column:
    """Column giving, for the row's partition id, the number of rows in earlier partitions."""
    totals = dict(counts)
    size = max(totals) + 1 if totals else 1
    running, offsets = 0, []
    for pid in range(size):
        offsets.append(running)
        running += totals.get(pid, 0)
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(PARTITION) + 1)


def with_row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense zero-based position in ``order``; the result does not depend on partitioning
    as long as rows equal in ``order`` are interchangeable."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = range_sorted(df, order_cols, num_partitions)
    counts = [(r[0], r[1]) for r in ranged.groupBy(PARTITION).count().collect()]
    local = F.monotonically_increasing_id() - F.shiftleft(F.col(PARTITION).cast("long"), 33)
    return ranged.withColumn(name, _offsets(counts) + local).drop(PARTITION)


def with_prefix_sum(
    df: DataFrame,
    order: str,
    amount: str,
    name: str = "cum_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over all rows strictly earlier in ``order`` (``order`` unique).

    Used to turn per-value counts into ranks over the whole table.
    """
    ship_package(df.sparkSession)
    ranged = range_sorted(df, [F.col(order)], num_partitions)
    totals = [(r[0], int(r[1] or 0)) for r in ranged.groupBy(PARTITION).agg(F.sum(amount)).collect()]
    schema = StructType(ranged.schema.fields + [StructField(name, LongType())])

    def local_sums(batches):
        running = None
        current = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf[PARTITION].iloc[0])
            if pid != current:
                current, running = pid, 0
            vals = pdf[amount].fillna(0).astype("int64")
            before = vals.cumsum() - vals + running
            running = int(before.iloc[-1] + vals.iloc[-1])
            yield pdf.assign(**{name: before})

    with_local = ranged.mapInPandas(local_sums, schema)
    return with_local.withColumn(name, F.col(name) + _offsets(totals)).drop(PARTITION)
