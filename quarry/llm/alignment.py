"""Align the tokens of two vocabularies: groups that cover the same bytes, and how often tokens are linked."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from quarry.llm.common import staged
from quarry.llm.grams import light_slices
from quarry.llm.vocabulary import text_ids, token_bytes
from quarry.session import ship_package

#: The most frequent pairs, up to so many, travel to every task (16 bytes each); links of rarer ones are joined.
SENT_PAIRS = 1_000_000


@lru_cache(maxsize=2)
def byte_tokens(ranks_file: bytes) -> list[bytes]:
    found = token_bytes(ranks_file)
    out = [b""] * (max(found.values()) + 1)
    for token, i in found.items():
        out[i] = token
    return out


@lru_cache(maxsize=2)
def pieces(model: bytes):
    """The encoder of a piece vocabulary and the bytes of its entries; control entries have none."""
    from sentencepiece import SentencePieceProcessor
    found = SentencePieceProcessor(model_proto=model)
    names = [found.id_to_piece(i) for i in range(found.get_piece_size())]
    return found, [b"" if found.is_control(i) or found.is_unknown(i) else bytes([int(n[3:-1], 16)]) if found.is_byte(i)
                   else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from 0, given where tokens of both sides end. The last ends must agree.

    Every token points to the token of the other side that reaches farthest right of those it overlaps. Where
    two end together, the second side's one points to itself. Following pointers, twice as far each round, leads
    all tokens of a group to that one.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    to = np.concatenate([n + over_a, np.where(last, n + np.arange(len(b_ends)), over_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            break
        to = farther
    number = np.cumsum(last) - 1
    return number[to[:n] - n], number[to[n:] - n]


ALIGNED = ["a_ids", "a_groups", "b_ids", "b_groups"]


def aligned_batches(batches: Iterator[pa.RecordBatch], ranks_file: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """See ``aligned``."""
    a_bytes, (encoder, b_bytes) = byte_tokens(ranks_file), pieces(model)
    a_length, b_length = (np.array([len(t) for t in side]) for side in (a_bytes, b_bytes))
    none = np.zeros(0, np.int32)
    for batch in light_slices(batches, 1 << 20):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        a, b = [], []
        for text, own in zip(texts, encoder.encode(texts, num_threads=1)):
            spelled = f" {text}".encode()
            ids = text_ids(ranks_file, f" {text}", special=False) if text else none
            same = a_length[ids].sum() == len(spelled) and b"".join([b_bytes[i] for i in own]) == spelled
            a.append(ids if same else none)
            b.append(np.array(own, np.int32) if same else none)
        a_starts, b_starts = starts(a), starts(b)
        a, b = np.concatenate(a), np.concatenate(b)
        a_groups, b_groups = groups(np.cumsum(a_length[a]), np.cumsum(b_length[b]))
        before = np.append(b_groups, 0)[b_starts[:-1]]  # groups of earlier texts; of no use where a text has none
        a_groups -= np.repeat(before, np.diff(a_starts))
        b_groups -= np.repeat(before, np.diff(b_starts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), parts(a, a_starts), parts(a_groups, a_starts), parts(b, b_starts), parts(b_groups, b_starts)],
            names=["doc_id", *ALIGNED])


def aligned(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the token ids ``a_ids`` and ``b_ids`` of a space and the text, and the
    group of each token, ``a_groups`` and ``b_groups``, from 0 (all little-endian, 32 bits each).

    A group is the shortest stretch of text at whose end a token of either vocabulary ends. ``ranks_path`` names a
    byte-level vocabulary as ranked tokens, ``pieces_path`` a piece vocabulary that puts a space before the text.
    Special tokens in a text are plain text. A text that is null or empty, or whose tokens do not spell it, has
    no tokens. Repeated rows are aligned one by one.
    """
    ranks_file, model = Path(ranks_path).read_bytes(), Path(pieces_path).read_bytes()
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"], *[StructField(name, BinaryType()) for name in ALIGNED]])
    return docs.select("doc_id", "text").mapInArrow(lambda batches: aligned_batches(batches, ranks_file, model), schema)


def starts(lists: list[np.ndarray]) -> np.ndarray:
    """Where each list starts among the values of all, and their number."""
    return np.cumsum([0, *map(len, lists)])


def parts(values: np.ndarray, starts: np.ndarray, kind: str = "<u4") -> pa.Array:
    """Binary values: the numbers between one start and the next."""
    data = np.ascontiguousarray(values, kind)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def whole(column: pa.Array, kind: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values together, and where each value starts: the reverse of ``parts``."""
    lists = [np.frombuffer(x.as_buffer(), dtype=kind) for x in column]
    return np.concatenate(lists), starts(lists)


def spelled(a: np.ndarray, a_groups: np.ndarray, b: np.ndarray, b_groups: np.ndarray) -> np.ndarray:
    """The ids of both sides in the order of their groups, ``a1,a2|b1;a3|b2,b3;``, each with its mark in a
    field of fixed width, filled up with zero bytes."""
    marks = id_texts(max(a.max(initial=0), b.max(initial=0)).item().bit_length())
    a_sizes, b_sizes = np.bincount(a_groups), np.bincount(b_groups)
    out = np.empty(len(a) + len(b), marks.dtype)
    out[np.arange(len(a)) + (np.cumsum(b_sizes) - b_sizes)[a_groups]] = marks[np.diff(a_groups, append=-1).astype(bool) * 1, a]
    out[np.arange(len(b)) + np.cumsum(a_sizes)[b_groups]] = marks[np.diff(b_groups, append=-1).astype(bool) * 2, b]
    return out


@lru_cache(maxsize=2)
def id_texts(bits: int) -> np.ndarray:
    """Decimal texts of all ids of so many bits, followed by a comma, a bar or a semicolon."""
    plain = np.arange(1 << bits).astype(f"S{len(str(1 << bits))}")
    return np.stack([np.char.add(plain, mark) for mark in (b",", b"|", b";")])


SUMMARY = [*[StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")], StructField("groups_sha256", StringType()),
           StructField("pairs", BinaryType()), StructField("times", BinaryType())]


def summarised_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of the batches of ``aligned``."""
    for batch in batches:
        (a, a_at), (a_groups, _), (b, b_at), (b_groups, _) = (whole(batch.column(name)) for name in ALIGNED)
        b_last = np.diff(np.append(b_groups, 0).astype(np.int64)) != 0
        b_last[b_at[1:][np.diff(b_at) > 0] - 1] = True
        n_groups = np.diff(np.append(0, np.cumsum(b_last))[b_at])
        before = np.cumsum(n_groups) - n_groups
        a_groups, b_groups = (g + np.repeat(before, np.diff(at)) for g, at in ((a_groups, a_at), (b_groups, b_at)))
        texts = spelled(a, a_groups, b, b_groups)
        links = a[np.diff(a_groups, append=-1) != 0].astype(np.int64) << 32 | b[b_last]
        hashes, pairs, times = [], [], []
        for doc, (at, n) in enumerate(zip(before, n_groups)):
            own = texts[a_at[doc] + b_at[doc]:a_at[doc + 1] + b_at[doc + 1]].tobytes().translate(None, b"\0")
            hashes.append(hashlib.sha256(own[:-1]).hexdigest() if own else "")
            found = np.unique(links[at:at + n], return_counts=True)
            pairs.append(found[0])
            times.append(found[1])
        at = starts(pairs)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(n_groups), pa.array(hashes),
             parts(np.concatenate(pairs), at, "<i8"), parts(np.concatenate(times), at)],
            names=["doc_id", *[f.name for f in SUMMARY]])


def summarised(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """What ``aligned`` finds, in brief: per row the numbers of tokens and groups, the SHA-256 of the groups written
    as ``a1,a2|b1;a3|b2,b3`` (empty without tokens), and its links.

    A link joins the two tokens that end a group. ``pairs`` holds the distinct linked ids, the first side's in the
    upper half of 64 bits, and ``times`` (32 bits) how many links each has. The tokens never leave the task.
    """
    ranks_file, model = Path(ranks_path).read_bytes(), Path(pieces_path).read_bytes()
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: summarised_batches(aligned_batches(batches, ranks_file, model)), StructType([docs.schema["doc_id"], *SUMMARY]))


def pair_counts(summaries: DataFrame) -> DataFrame:
    """Links of every ``pair`` of ids in the corpus, ``n``, and whether no other pair of its second id has more (``best``)."""
    schema = StructType([StructField("pair", LongType()), StructField("n", LongType())])

    def run(batches):
        held, size = [], 0

        def counted():
            pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            return pairs, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in light_slices(batches):
            held.append((whole(batch.column("pairs"), "<i8")[0], whole(batch.column("times"))[0]))
            size += len(held[-1][0])
            if size > 2_000_000:
                held = [counted()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], names=schema.names)
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([*map(pa.array, counted())], names=schema.names)

    counts = summaries.select("pairs", "times").mapInArrow(run, schema).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = staged(counts, "pair-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # one row per id of the vocabulary
    return counts.join(F.broadcast(most), second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rated(summaries: DataFrame) -> DataFrame:
    """``summaries`` with ``n_links``, ``n_best`` (links of a best pair) and ``count_sum`` (over links, the links of
    their pair in the corpus) in place of its pairs. Reads ``summaries`` more than once.

    Every task looks the most frequent pairs up in a table of bounded size. Links of other pairs, each of
    them rare, are joined to their counts.
    """
    counts = staged(pair_counts(summaries), "rated-pairs")
    sent = counts.orderBy(F.desc("n"), "pair").limit(SENT_PAIRS).toArrow().sort_by("pair")
    known, n, best = (sent.column(c).to_numpy() for c in ("pair", "n", "best"))
    kept = [f for f in summaries.schema if f.name not in ("pairs", "times")]
    sums = [StructField(name, LongType()) for name in ("n_links", "n_best", "count_sum")]
    rest = [StructField(name, ArrayType(LongType())) for name in ("rare", "rare_times")]
    schema = StructType([*kept, *sums, *rest])

    def run(batches):
        for batch in light_slices(batches):
            pairs, at = whole(batch.column("pairs"), "<i8")
            times = whole(batch.column("times"))[0].astype(np.int64)
            place = np.searchsorted(known, pairs)
            found = np.append(known, -1)[place] == pairs
            each = [times, times * np.append(best, False)[place] * found, times * np.append(n, 0)[place] * found]
            totals = [np.diff(np.append(0, np.cumsum(x))[at]) for x in each]
            rare = pa.array(np.append(0, np.cumsum(~found))[at], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], *map(pa.array, totals),
                 *[pa.ListArray.from_arrays(rare, x[~found]) for x in (pairs, times)]], names=schema.names)

    out = summaries.mapInArrow(run, schema)
    if len(known) < SENT_PAIRS:
        return out.drop("rare", "rare_times")
    out = staged(out.withColumn("row", F.monotonically_increasing_id()), "rated-rows")
    links = out.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
    more = links.join(counts, F.col("link.rare") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("link.rare_times")).otherwise(0)).alias("best"),
        F.sum(F.col("link.rare_times") * F.col("n")).alias("sum"))
    return out.join(more, "row", "left").select(
        *[f.name for f in kept], "n_links", (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"))
