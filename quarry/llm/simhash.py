"""Near-duplicates by SimHash fingerprints, compared at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.common import staged, with_lists
from quarry.llm.components import components
from quarry.llm.grams import add_columns
from quarry.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: The 64 bits in three parts (first bit, width). Fingerprints within 4 bits agree within 1 in one part.
PARTS = ((0, 22), (22, 21), (43, 21))

#: An anchor with more fingerprints is compared in pairs of blocks of about half this size.
ANCHOR_ROWS = 20_000

#: Groups up to this size are compared all at once, larger ones by a search from member to member.
SMALL_GROUP = 32


def fingerprint(text: str | None) -> int:
    """64 bits; a bit is set when it is in more than half of the shingles' hashes."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= SHINGLE_WORDS:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-SHINGLE_WORDS]]).tolist()
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[SHINGLE_WORDS - 1:] - 1).tolist())]
    counts = np.zeros(64, dtype=np.int64)
    hashes = np.array(hashes, dtype="<u8")
    for part in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def syndrome(x: np.ndarray) -> np.ndarray:
    """Of the Hamming code on the low 15 bits: 0 for code words, else the place of the wrong bit."""
    out = np.zeros(len(x), dtype=np.int64)
    for place in range(1, 16):
        out ^= ((x >> (place - 1)) & 1) * place
    return out


def steps_to_anchors(width: int, radius: int = 2) -> list[np.ndarray]:
    """By syndrome, the bit patterns of weight up to ``radius`` that lead from a value to an anchor.

    Anchors are the values whose low 15 bits are a code word. They cover all values within one bit,
    and a neighbour within one bit is then within two of the same anchor.
    """
    one = [1 << i for i in range(width)]
    patterns = np.array([0, *one, *(a | b for i, a in enumerate(one) for b in one[:i])], dtype=np.int64)
    own = syndrome(patterns)
    return [patterns[own == s] for s in range(16)]


def anchored(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all anchors near each fingerprint, with the fingerprint."""
    for number, (first, width) in enumerate(PARTS):
        part = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        wrong = syndrome(part)
        for s, steps in enumerate(steps_to_anchors(width)):
            at = wrong == s
            keys = (part[at, None] ^ steps) | (number << 32)
            yield keys.ravel(), np.repeat(prints[at], len(steps))


def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= MAX_BITS


def links_of_small(key: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All links within groups of equal keys, by comparing rows 1, 2, 3 ... places apart."""
    for apart in range(1, SMALL_GROUP):
        same = np.flatnonzero(key[apart:] == key[:-apart])
        if not len(same):
            break
        a, b = prints[same], prints[same + apart]
        hit = near(a, b)
        yield a[hit], b[hit]


def links_of_large(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a group just as all its links would, at most one per fingerprint."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            member = queue.pop()
            hit = near(left, np.full(len(left), member))
            found = left[hit]
            if len(found):
                left = left[~hit]
                queue.extend(found)
                yield np.full(len(found), member), found


def group_links(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of a key-sorted run of rows."""
    if not len(key):
        return prints, prints
    edges = np.flatnonzero(np.diff(key)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(key)]])
    large = ends - starts > SMALL_GROUP
    found = [pair for a, b in zip(starts[large], ends[large]) for pair in links_of_large(prints[a:b])]
    small = np.repeat(~large, ends - starts)
    found += links_of_small(key[small], prints[small])
    empty = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate([p[i] for p in found]) if found else empty for i in (0, 1))


ANCHORED = StructType([StructField("key", LongType()), StructField("print", LongType())])
LINKS = StructType([StructField("a", LongType()), StructField("b", LongType())])


def to_anchors(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            for keys, prints in anchored(batch.column("print").slice(start, 4096).to_numpy(zero_copy_only=False)):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints)], names=ANCHORED.names)


def compare_groups(batches):
    """Links within equal ``key`` and ``block``; rows come sorted, and a group may span batches."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "block", "print")]
        key, block, prints = rows = [np.concatenate(pair) for pair in zip(held, new)]
        earlier = np.flatnonzero((key != key[-1]) | (block != block[-1])) if len(key) else []
        whole = int(earlier[-1]) + 1 if len(earlier) else 0
        yield link_batch(*(c[:whole] for c in rows))
        held = [c[whole:] for c in rows]
    yield link_batch(*held)


def link_batch(key: np.ndarray, block: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """The links of whole groups as an Arrow batch."""
    changes = np.concatenate([[0], (np.diff(key) != 0) | (np.diff(block) != 0)]) if len(key) else key
    a, b = group_links(np.cumsum(changes), prints)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=LINKS.names)


def linked(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``print`` that connect all those within
    ``MAX_BITS`` of each other. No group yields all its pairs.
    """
    ship_package(prints.sparkSession)
    rows = prints.select("print").mapInArrow(to_anchors, ANCHORED)
    crowded = staged(rows.groupBy("key").count().where(F.col("count") > ANCHOR_ROWS), "crowded-anchors")
    if crowded.isEmpty():
        rows = rows.withColumn("block", F.lit(0).cast("long"))
    else:
        # Every two of a crowded anchor's blocks meet in one group, so no task holds the whole anchor.
        blocks = crowded.select("key", F.ceil(F.col("count") * 2 / ANCHOR_ROWS).alias("n"))
        rows = rows.join(blocks, "key", "left").withColumn("n", F.coalesce("n", F.lit(1)))
        own = F.pmod(F.xxhash64("print"), F.col("n"))
        rows = rows.withColumn("own", own).select("key", "print", "n", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other"))
        rows = rows.select("key", "print", (F.least("own", "other") * F.col("n") + F.greatest("own", "other")).alias("block"))
    dealt = rows.repartition("key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(compare_groups, LINKS)


def grouped(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``print`` (its fingerprint as a signed number) and
    ``component_id``, the smallest ``doc_id`` reachable over links of up to ``MAX_BITS`` bits.

    Texts without words, null included, have fingerprint 0 and are linked like any other. Documents
    without an id link others, but are never a component's name. Other columns are ignored.
    """
    prints = staged(add_columns(docs, StructType([StructField("print", LongType())]),
                                lambda: lambda texts: [[fingerprint(t) for t in texts]], keep=["doc_id"])
                    .toDF("doc_id", "print"), "fingerprints")
    first = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(linked(first)).toDF("print", "root")
    joined = first.join(roots, "print")
    named = joined.join(joined.groupBy("root").agg(F.min("first").alias("least")), "root").select("print", "least")
    known = first.join(named, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return prints.join(known, "print").select("doc_id", "print", "component_id")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The first document of every group of near-duplicates, with all its columns.

    Of rows that repeat an id one stays. Rows without an id are not compared and stay.
    """
    groups = staged(grouped(docs.where("doc_id is not null")), "near-duplicates")
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = with_lists(docs, later, "left_anti")
    repeated = staged(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    return with_lists(kept, repeated, "left_anti").unionByName(with_lists(kept, repeated, "left_semi").dropDuplicates(["doc_id"]))
