"""Mix sources to target weights by hash thresholds, without sorting the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import free_names, staged, word_count
from quarry.operators.ordering import with_row_index
from quarry.session import cut_lineage

BUCKET_BITS = 12

#: Thresholds of up to so many sources are sent to all tasks.
SENT_SOURCES = 100_000


def source_targets(sized: DataFrame, weights: Sequence[float], budget_share: float,
                   max_repeats: int) -> DataFrame:
    """One row per source (``source``, ``source_size``, ``weight``, ``target``).

    Sources in code-point order, null last, take the weights in turn. Together they share
    ``budget_share`` of all sizes by weight. No target exceeds ``max_repeats`` times its source;
    what a full source leaves goes to the others by weight, until none is above its limit.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_row_index(totals, [F.col("source").asc_nulls_last()], "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(ranked.withColumn(
        "weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))))
    limit = F.col("source_size") * float(max_repeats)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full_before = 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        spent, open_weight, n_full = ranked.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n_full == full_before or not open_weight:
            break
        full_before = n_full
        level = (total * budget_share - (spent or 0.0)) / open_weight
    target = F.least(limit, F.lit(level) * F.col("weight")) if full_before >= 0 else limit
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` that every document gets, and ``cut``, the hash up to which documents
    get one more.

    Sizes are summed by source and hash bucket. The bucket in which a source's budget ends is cut
    into finer buckets, and only its rows are read for that, until it holds a single hash. That
    last document is taken when this brings the source nearer to its target.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = cut_lineage(targets.withColumn("copies", copies.cast("long")).withColumn(
        "need", F.col("target") - F.col("copies") * F.col("source_size")))
    pending = state.where("need > 0").select("source", "need", F.lit(0).cast("long").alias("prefix"))
    rows = sized.where("size > 0")
    closed, bits = None, 0
    while True:
        prefix = F.lit(0).cast("long") if bits == 0 else F.shiftright("hash", 64 - bits)
        bits = min(64, bits + BUCKET_BITS)
        bucket = F.col("hash") if bits == 64 else F.shiftright("hash", 64 - bits)
        a, b = rows.select("source", "size", "hash", prefix.alias("prefix")).alias("a"), pending.alias("b")
        found = a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.prefix") == F.col("b.prefix")))
        sums = (found.select("a.source", "size", "hash", "need").groupBy("source", "need", bucket.alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        edge = cut_lineage(sums.where("before < need and need <= before + size"))
        whole = (F.col("need") - F.col("before")) * 2 >= F.col("size")
        ended = edge.where("low = high").select("source", F.col("low").alias("cut"), whole.alias("with_cut"))
        closed = ended if closed is None else closed.unionByName(ended)
        pending = edge.where("low < high").select(
            "source", (F.col("need") - F.col("before")).alias("need"), F.col("bucket").alias("prefix"))
        if pending.isEmpty():
            break
    s, c = state.alias("s"), closed.alias("c")
    return s.join(c, F.col("s.source").eqNullSafe(F.col("c.source")), "left").select(
        "s.source", "source_size", "target", "copies", "cut", "with_cut")


def copies_taken(hash_: Column) -> Column:
    """How often the mix takes a document; the thresholds are the columns of ``mix``."""
    under = (hash_ < F.col("mix.cut")) | ((hash_ == F.col("mix.cut")) & F.col("mix.with_cut"))
    return F.col("mix.copies") + F.when(under, 1).otherwise(0)


def with_thresholds(docs: DataFrame, weights: Sequence[float], budget_share: float,
                    max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and hashes, and the thresholds of their sources."""
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("hash")), "mix-sizes")
    return sized, thresholds(sized, source_targets(sized, weights, budget_share, max_repeats))


def with_source(rows: DataFrame, mix: DataFrame) -> DataFrame:
    """``rows`` as ``doc`` with the thresholds of their source as ``mix``, which travel to the rows unless
    there are very many sources."""
    mix = cut_lineage(mix)
    mix = F.broadcast(mix) if mix.count() <= SENT_SOURCES else mix
    return rows.alias("doc").join(mix.alias("mix"), F.col("doc.source").eqNullSafe(F.col("mix.source")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.5,
             max_repeats: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its source
    in words and ``taken``, the words that the mix takes from it, repeats counted.

    Documents are taken whole, zero to ``max_repeats`` times. Null texts have size 0, a null source
    is a source of its own, rows equal in id and text are taken or left together, and an empty
    table gives an empty plan. Other columns are ignored.
    """
    sized, mix = with_thresholds(docs, weights, budget_share, max_repeats)
    out = with_source(sized, mix)
    return out.select("doc.doc_id", "doc.size", "mix.source_size", "mix.target",
                      (copies_taken(F.col("doc.hash")) * F.col("doc.size")).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.5,
          max_repeats: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_plan` takes it.

    Documents without words have nothing to take and stay out.
    """
    _, mix = with_thresholds(docs, weights, budget_share, max_repeats)
    out = with_source(docs, mix)
    (copy,) = free_names(docs, "copy")
    times = F.when(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), copies_taken(F.xxhash64("doc.doc_id", "doc.text")))
    copies = F.array_repeat(F.lit(0), F.coalesce(times, F.lit(0)).cast("int"))
    return out.select("doc.*", F.explode(copies).alias(copy)).drop(copy)
