"""Approximate nearest neighbours: probed lists, scanned with an adaptive number of dimensions."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.llm.grams import fit_in_task
from quarry.session import ship_package

#: About so many vectors train the list centres.
SAMPLE_ROWS = 20_000

#: Rows of one list that one task compares with one block of queries.
BLOCK_ROWS = 20_000
QUERY_ROWS = 4_000

#: Dimensions read between two tests, and the spread that a partial distance is allowed: a larger
#: spread abandons fewer true neighbours.
COLUMN_BLOCK = 16
SPREAD = 2.1


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with an id and a finite, non-zero vector of the most frequent length."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    common = sound.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return sound.where(F.size(vector) == (common["d"] if common else 0))


def matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype=np.float32)


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to all centres."""
    return (x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1)


def fit_centres(rows: list[dict], n_lists: int, rounds: int = 8) -> bytes:
    """k-means on a bounded sample, from distinct rows."""
    x = np.unique(np.array([r["vector"] for r in rows], dtype=np.float64), axis=0)
    random = np.random.default_rng(7)
    centres = x[random.permutation(len(x))[:n_lists]]
    for _ in range(rounds):
        own = nearest_centres(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return pickle.dumps(centres)


def scan(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` nearest rows of each query, by dimension blocks.

    After a random rotation every block carries a fair share of a distance. A row is abandoned once
    its distance so far, scaled up to all dimensions, is farther beyond the best ``k`` so far than
    chance allows. What remains is measured exactly on the original vectors.
    """
    d = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(11).standard_normal((d, d)))[0]
    turned, turned_queries = vectors @ turn, queries @ turn
    exact = lambda rows, q: ((vectors[rows] - q) ** 2).sum(1)
    for query_id, q, tq in zip(query_ids, queries, turned_queries):
        alive = np.flatnonzero(ids != query_id)
        first = exact(alive[:4 * k], q)
        limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
        so_far = np.zeros(len(alive))
        for start in range(0, d, COLUMN_BLOCK):
            end = min(start + COLUMN_BLOCK, d)
            so_far += ((turned[alive, start:end] - tq[start:end]) ** 2).sum(1)
            slack = (1 + SPREAD / np.sqrt(end)) ** 2 if end < d else 1 + 1e-6
            stay = so_far * (d / end) <= limit * slack + 1e-9
            alive, so_far = alive[stay], so_far[stay]
        found = exact(alive, q)
        best = np.lexsort((ids[alive], found))[:k]
        yield from zip([query_id] * len(best), ids[alive[best]], np.sqrt(found[best]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, probe_share: float = 0.85) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest rows of ``vectors`` found for
    each of ``queries`` (both ``id``, ``vector``), by Euclidean distance, ties to the smaller id.

    Vectors are dealt to lists around centres, and a query reads the nearest ``probe_share`` of the
    lists, or more if these hold too few rows. Embeddings without marked clusters need most lists for
    a recall over 0.95; with marked clusters a small share does. Rows with the query's own id, and vectors that are null,
    zero, of an unusual length or hold null or non-finite numbers, take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = usable(vectors.select("id", F.col("vector").cast("array<double>").alias("vector")), "vector")
    queries = usable(queries.select("id", F.col("vector").cast("array<double>").alias("vector")), "vector")
    total = vectors.count()
    n_lists = int(min(max(total ** 0.5 / 4, 1), 4096))
    sample = vectors.where((F.xxhash64("id") / 2.0 ** 64 + 0.5) < SAMPLE_ROWS / max(total, 1)).limit(2 * SAMPLE_ROWS)
    centres = pickle.loads(fit_in_task(sample.select("vector"), lambda rows: fit_centres(rows, n_lists))) if total else np.zeros((0, 1))

    def deal(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            own = nearest_centres(x, centres).argmin(1) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], names=[*batch.schema.names, "list"])

    dealt = vectors.mapInArrow(deal, StructType([*vectors.schema, StructField("list", IntegerType())]))
    sizes = np.zeros(max(len(centres), 1), dtype=np.int64)
    for row in dealt.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    probes = max(1, int(np.ceil(len(centres) * probe_share)))

    def ask(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            order = nearest_centres(x, centres).argsort(1, kind="stable") if len(x) and len(centres) else np.zeros((len(x), 0), int)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            row, place = np.nonzero((np.arange(order.shape[1]) < probes) | (before < 4 * k + 1))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(order[row, place].astype(np.int32))],
                                             names=[*batch.schema.names, "list"])

    asked = queries.mapInArrow(ask, StructType([*queries.schema, StructField("list", IntegerType())]))
    # A crowded list, and the queries that read it, are cut into blocks; each pair of blocks is one group.
    per_list = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("query_blocks"))
    list_blocks = dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
    grid = F.broadcast(per_list.join(list_blocks, "list"))  # one row per list, 4096 at most
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own_of = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    rows = dealt.join(grid, "list").select("list", own_of("row_blocks").alias("row_block"), all_of("query_blocks").alias("query_block"), "id", "vector")
    asks = asked.join(grid, "list").select("list", all_of("row_blocks").alias("row_block"), own_of("query_blocks").alias("query_block"), "id", "vector")
    schema = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", DoubleType())])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = [t.column("id").to_numpy() for t in (left, right)]
            found = list(scan(ids[0], matrix(left.column("vector")), ids[1], matrix(right.column("vector")), k))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=schema.names)

    keys = ["list", "row_block", "query_block"]
    found = rows.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
