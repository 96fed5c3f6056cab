"""Removal of lines that repeat an earlier line of the corpus, word for word or nearly."""

from __future__ import annotations

from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from quarry.llm.common import free_names, let, staged, with_lists
from quarry.llm.grams import slices
from quarry.session import ship_package

SIMILARITY = 0.8

#: A word is ordered by its count if it has at least this share of all words, which at most ten million
#: words can have. Rarer words come before them.
COUNTED_SHARE = 1e-7

#: A word counts in a task from so many occurrences on, which keeps what the tasks send short.
LEAST_IN_TASK = 3

#: A line is first held against so many earlier candidates per word; if none matches, against all.
FIRST_CANDIDATES = 2

#: A set of words that more lines have is indexed for its first line only.
COPIES = 100

#: The lines of a common word beyond so many are compared in blocks.
GROUP_ROWS = 20_000

#: Groups up to this size are compared all at once, larger ones line by line.
SMALL_GROUP = 512

#: Up to so many words are sent to all tasks.
SENT_WORDS = 2_000_000

#: Bits of a word's number: its frequency class above its hash.
HASH_BITS, CLASS_BITS = 40, 6
TABLE_BITS = 22

#: Bytes that are hashed at once.
STRETCH = 1 << 18

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.random.default_rng(17).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0x94D049BB133111EB
    return tuple(np.cumprod(np.full(size, x, dtype=np.uint64)) for x in (base, pow(base, -1, 2 ** 64)))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every word of a text.

    A running sum over a stretch of text gives the hash of any part of it as a difference.
    """
    text = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = ~WHITE[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    out, first = np.zeros(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + STRETCH, "right")))
        part = text[base:ends[last - 1]]
        up, down = powers(STRETCH if len(part) <= STRETCH else len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mixed(out), starts


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


class Lines:
    """The lines of a few hundred texts as sets of numbered words, rarest first.

    ``values`` holds the words of all lines with words, from ``starts`` and ``n`` of them per line;
    ``row`` and ``number`` tell each line's text and place. ``blank_row`` and ``blank_number`` are
    those of the other lines.
    """

    def __init__(self, texts: list[str | None], classes: np.ndarray):
        encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        per_text = np.array([t.count(b"\n") + 1 for t in encoded])
        data = b"\n".join(encoded)
        hashes, places = word_hashes(data)
        breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
        line = np.searchsorted(breaks, places).astype(np.uint64)
        word = hashes >> np.uint64(64 - HASH_BITS)
        word |= classes[hashes & np.uint64((1 << TABLE_BITS) - 1)].astype(np.uint64) << np.uint64(HASH_BITS)
        bits = np.uint64(HASH_BITS + CLASS_BITS)
        if per_text.sum() < 1 << 18:
            both = np.sort((line << bits) | word)
            both = both[runs(both)]
            line, word = (both >> bits).astype(np.int64), both & np.uint64((1 << (HASH_BITS + CLASS_BITS)) - 1)
        else:
            by_line = np.lexsort((word, line))
            line, word = line[by_line].astype(np.int64), word[by_line]
            new = np.concatenate([[True], (np.diff(line) != 0) | (np.diff(word) != 0)]) if len(word) else np.zeros(0, bool)
            line, word = line[new], word[new]
        count = np.bincount(line, minlength=per_text.sum())
        row = np.repeat(np.arange(len(texts)), per_text)
        number = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        full = count > 0
        self.values, self.n = word.astype(np.int64), count[full]
        self.starts = np.cumsum(self.n) - self.n
        self.row, self.number = row[full], number[full]
        self.blank_row, self.blank_number = row[~full], number[~full]


def frequency_classes(docs: DataFrame) -> np.ndarray:
    """A table from hashes of words to classes of their counts over all texts; 0 for rare words.

    Words that share a place in the table share the higher class. The order of words decides how many
    lines are compared, never which are found similar.
    """
    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes)
        first = runs(hashes[order])
        return hashes[order][first], np.add.reduceat(counts[order], first) if len(first) else counts

    def run(batches):
        parts, total = [], 0
        for batch in slices(batches):
            words = np.sort(word_hashes("\n".join(t or "" for t in batch.column("text").to_pylist()).encode("utf-8", "replace").lower())[0])
            first = runs(words)
            parts.append((words[first], np.diff(np.append(first, len(words)))))
            total += len(words)
            if sum(len(h) for h, _ in parts) > 4_000_000:
                hashes, counts = counted(parts)
                parts = [(hashes[counts >= LEAST_IN_TASK], counts[counts >= LEAST_IN_TASK])]
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], names=["word", "count"])
        if parts:
            hashes, counts = counted(parts)
            kept = counts >= LEAST_IN_TASK
            yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), pa.array(counts[kept])], names=["word", "count"])

    schema = StructType([StructField("word", LongType()), StructField("count", LongType())])
    counts = staged(docs.select("text").mapInArrow(run, schema).groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    total = counts.where("word is null").agg(F.sum("count")).first()[0] or 0
    place = F.col("word").bitwiseAND((1 << TABLE_BITS) - 1).cast("int").alias("place")
    kind = F.least(F.floor(F.log2(F.col("count") / max(total * COUNTED_SHARE, 1)) * 3) + 1, F.lit((1 << CLASS_BITS) - 1))
    common = counts.where(F.col("word").isNotNull() & (F.col("count") >= total * COUNTED_SHARE)).groupBy(place).agg(
        F.max(kind).cast("short").alias("kind")).toArrow()
    classes = np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    classes[common["place"].to_numpy()] = common["kind"].to_numpy()
    return classes


def set_hashes(lines: Lines) -> np.ndarray:
    """One number for the set of words of each line."""
    if not len(lines.n):
        return np.zeros(0, np.int64)
    return np.add.reduceat(mixed(lines.values.astype(np.uint64) + np.uint64(1)), lines.starts).view(np.int64)


def prefix_size(n):
    """How many of the rarest words of a line must hold one that a similar line also has there."""
    return n - np.ceil(SIMILARITY * n - 1e-9).astype(np.int64) + 1


def prefixes(lines: Lines, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rarest words of the lines ``which``: the line and the word's place in it."""
    take = prefix_size(lines.n[which])
    return np.repeat(which, take), np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)


def line_sets(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """``doc_id``, ``line`` and ``words``, a hash of the line's set of words (null if it has none).

    ``common`` holds the words of its prefix that are in the upper half of the classes, which few
    lines have.
    """
    schema = StructType([docs.schema["doc_id"], StructField("line", IntegerType()), StructField("words", LongType()),
                         StructField("common", ArrayType(LongType()))])

    def run(batches):
        for batch in slices(batches):
            lines = Lines(batch.column("text").to_pylist(), classes)
            line, place = prefixes(lines, np.arange(len(lines.n)))
            word = lines.values[lines.starts[line] + place]
            often = word >> (HASH_BITS + CLASS_BITS - 1) > 0
            ends = np.cumsum(np.bincount(line[often], minlength=len(lines.n)))
            common = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(word[often], pa.int64()))
            blank = len(lines.blank_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.concatenate([lines.row, lines.blank_row]))),
                 pa.array(np.concatenate([lines.number, lines.blank_number]).astype(np.int32)),
                 pa.concat_arrays([pa.array(set_hashes(lines)), pa.nulls(blank, pa.int64())]),
                 pa.concat_arrays([common, pa.nulls(blank, common.type)])], names=schema.names)

    return docs.mapInArrow(run, schema)


#: Bits that say whether an even or odd number of a line's words fall on them: 64 for every line, 192
#: more for lines of ``LONG_LINE`` words or more (0 for others).
PARITY = ("parity", "parity_2", "parity_3", "parity_4")
LONG_LINE = 48


def parities(lines: Lines) -> list[np.ndarray]:
    one = np.uint64(1)
    first = one << (lines.values & 63).astype(np.uint64)
    at = (lines.values >> 6 & ((1 << HASH_BITS - 6) - 1)) % 192
    wide = one << (at & 63).astype(np.uint64)
    parts = [first, *(np.where(at >> 6 == i, wide, np.uint64(0)) for i in range(3))]
    out = [np.bitwise_xor.reduceat(part, lines.starts).view(np.int64) for part in parts]
    return [out[0], *(np.where(lines.n >= LONG_LINE, part, 0) for part in out[1:])]


ENTRIES = [StructField("word", LongType()), StructField("block", LongType()), StructField("line", IntegerType()),
           StructField("n", IntegerType()), StructField("place", IntegerType()), *(StructField(c, LongType()) for c in PARITY)]


def index_entries(docs: DataFrame, classes: np.ndarray, crowded: dict[int, int], copied: pa.Table | None = None,
                  only: np.ndarray | None = None) -> DataFrame:
    """The prefix of every line, one row per word: ``word``, the line (``doc_id``, ``line``), its
    number of words ``n``, the word's ``place`` in it and its ``PARITY``. ``only`` limits it to some words.

    Lines with the same words within a slice of the input are indexed once, for the first of them, and
    those of a ``copied`` set (``words``, ``doc_id``, ``line`` of its first line) once in all. Lines of up to three words match only the same words, which needs no index. The lines of a
    ``crowded`` word are dealt to so many parts, and every two parts meet in one ``block``.
    """
    schema = StructType([docs.schema["doc_id"], *ENTRIES])
    hot = np.array(sorted(crowded), dtype=np.int64)
    parts_of_hot = np.array([crowded[w] for w in hot.tolist()] + [1], dtype=np.int64)
    first_of = {words: (doc, line) for words, doc, line in zip(*(c.to_pylist() for c in copied.columns))} if copied else {}
    sets_copied = np.array(sorted(first_of), dtype=np.int64)

    def run(batches):
        for batch in slices(batches):
            lines = Lines(batch.column("text").to_pylist(), classes)
            if not len(lines.n):
                continue
            ids = batch.column("doc_id").to_pylist()
            rank = np.argsort(np.array(sorted(range(len(ids)), key=ids.__getitem__)))
            in_order = np.lexsort((lines.number, rank[lines.row]))
            words, at = np.unique(set_hashes(lines)[in_order], return_index=True)
            first = in_order[at]
            copies = [i for i in np.flatnonzero(np.isin(words, sets_copied)).tolist()
                     if first_of[int(words[i])] != (ids[lines.row[first[i]]], lines.number[first[i]])]
            first = np.delete(first, copies)
            line, place = prefixes(lines, first[lines.n[first] > 3])
            parity = parities(lines)
            word = lines.values[lines.starts[line] + place]
            if only is not None:
                wanted = np.isin(word, only)
                line, place, word = line[wanted], place[wanted], word[wanted]
            at_hot = np.searchsorted(hot, word)
            parts = parts_of_hot[np.where(np.append(hot, -1)[at_hot] == word, at_hot, len(hot))]
            again = np.repeat(np.arange(len(line)), parts)
            other = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
            line, place, word, parts = line[again], place[again], word[again], parts[again]
            own = (lines.values[lines.starts[line]] ^ parity[0][line]) % parts
            block = np.minimum(own, other) * parts + np.maximum(own, other)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.row[line])), pa.array(word), pa.array(block),
                 *(pa.array(c.astype(np.int32)) for c in (lines.number[line], lines.n[line], place)),
                 *(pa.array(c[line]) for c in parity)], names=schema.names)

    return docs.mapInArrow(run, schema)


def may_match(earlier: list[np.ndarray], later: list[np.ndarray]) -> np.ndarray:
    """Places of the pairs of rows (``n``, ``place``, ``PARITY``) sharing a word that pass the filters.

    Similar lines have similar lengths, enough words left from the shared one on, and few words that
    only one of them has, so few bits of parity that differ.
    """
    both = earlier[0] + later[0]
    left = np.minimum(earlier[0] - earlier[1], later[0] - later[1])
    share = np.float32(SIMILARITY / (1 + SIMILARITY))
    found = np.flatnonzero(left >= both * share - np.float32(1e-3))
    needed = np.ceil(both[found] * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    differ = lambda i, at: np.bitwise_count((earlier[i][at] ^ later[i][at]).view(np.uint64)).astype(np.int64)
    near = differ(2, found) <= both[found] - 2 * needed
    found, most = found[near], (both[found] - 2 * needed)[near]
    long = (earlier[0][found] >= LONG_LINE) & (later[0][found] >= LONG_LINE)
    return found[~long | (differ(3, found) + differ(4, found) + differ(5, found) <= most)]


def pairs_of_groups(group: np.ndarray, rows: dict[str, np.ndarray], most: int | None,
                    entry: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(later, earlier, more)`` rows of the same group that pass the filters.

    With ``most``, a line keeps its earliest pairs, and ``more`` says that others were left out.
    ``entry`` has ascending numbers, equal for rows of the same line, which are no pair.
    """
    entry = np.arange(len(group)) if entry is None else entry
    before = np.searchsorted(entry, entry)
    starts = runs(group)
    size = np.diff(np.append(starts, len(group)))
    columns = [rows[c] for c in ("n", "place", *PARITY)]
    later, earlier, cut = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Groups of like size together: all rows against those 1, 2, 3 ... places before them.
    least = 1
    for largest in (*(x for x in (4, 16, 64) if x < SMALL_GROUP), SMALL_GROUP):
        own = np.flatnonzero(np.repeat((size > least) & (size <= largest), size))
        mine, lines, values = group[own], entry[own], [c[own] for c in columns]
        for apart in range(1, min(largest, len(own))):
            hit = may_match([v[:-apart] for v in values], [v[apart:] for v in values])
            hit = hit[(mine[hit] == mine[hit + apart]) & (lines[hit] != lines[hit + apart])]
            later.append(own[hit + apart])
            earlier.append(own[hit])
        least = largest
    for start, end in zip(starts[size > SMALL_GROUP], (starts + size)[size > SMALL_GROUP]):
        for row in (np.flatnonzero(rows["asks"][start + 1:end]) + start + 1).tolist():
            # Copies find a match among the first lines; only the others are held against all.
            for a, b in ((start, min(start + 256, before[row])), (start + 256, before[row])):
                hit = may_match([c[a:b] for c in columns], [np.full(max(b - a, 0), c[row]) for c in columns]) + a
                earlier.append(hit)
                later.append(np.full(len(hit), row))
                if most is not None and len(hit):
                    if b < before[row]:
                        cut.append(np.array([row]))
                    break
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    asked = rows["asks"][later]
    later, earlier = later[asked], earlier[asked]
    in_order = np.lexsort((earlier, later))
    later, earlier = later[in_order], earlier[in_order]
    if most is None:
        return later, earlier, np.zeros(len(later), dtype=bool)
    place = np.arange(len(later)) - np.searchsorted(later, later)
    cut = np.concatenate([*cut, later[place >= most]])
    return later[place < most], earlier[place < most], np.isin(later[place < most], cut)


def candidates(entries: DataFrame, most: int | None) -> DataFrame:
    """Pairs of a line (``doc_id``, ``line``) and an earlier one (``first_doc``, ``first_line``) that may be
    similar: up to ``most`` for each shared word, or all. ``more`` is true where some were left out.
    Lines whose ``asks`` is false get none.
    """
    id_type = entries.schema["doc_id"].dataType
    schema = StructType([StructField("doc_id", id_type), StructField("line", IntegerType()), StructField("first_doc", id_type),
                         StructField("first_line", IntegerType()), StructField("more", BooleanType())])

    def changes(table: pa.Table) -> np.ndarray:
        word, block = (table.column(c).to_numpy() for c in ("word", "block"))
        return (np.diff(word) != 0) | (np.diff(block) != 0)

    def numbered(new: np.ndarray, size: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(new)]) if size else np.zeros(0, np.int64)

    def compared(table: pa.Table) -> pa.RecordBatch:
        size, new = table.num_rows, changes(table)
        # A row that the corpus repeats has its lines here more than once.
        other = new | (np.diff(table.column("line").to_numpy()) != 0)
        if size:
            ids = table.column("doc_id")
            other |= pc.not_equal(ids.slice(1), ids.slice(0, size - 1)).to_numpy()
        later, earlier, more = pairs_of_groups(
            numbered(new, size), {c: table.column(c).to_numpy() for c in ("n", "place", *PARITY, "asks")}, most, numbered(other, size))
        ends = [table.column(c).take(pa.array(at)) for at in (later, earlier) for c in ("doc_id", "line")]
        return pa.RecordBatch.from_arrays([*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.nulls(0, c.type) for c in ends), pa.array(more)],
                                          names=schema.names)

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            last = np.flatnonzero(changes(table))
            whole = int(last[-1]) + 1 if len(last) else 0
            yield compared(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield compared(held)

    return (entries.repartition("word", "block").sortWithinPartitions("word", "block", "doc_id", "line")
            .mapInArrow(run, schema).groupBy(*schema.names[:4]).agg(F.max("more").alias("more")))


def similar(pairs: DataFrame, docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """The ``pairs`` whose sets of words have a Jaccard similarity of ``SIMILARITY`` or more."""
    ends = pairs.select("doc_id", "line").union(pairs.select("first_doc", "first_line"))
    wanted = staged(ends.groupBy("doc_id").agg(F.collect_set("line").alias("wanted")), "candidate-lines")
    asked = with_lists(docs, wanted, "inner", "wanted")
    schema = StructType([docs.schema["doc_id"], StructField("line", IntegerType()), StructField("tokens", ArrayType(LongType()))])

    def run(batches):
        for batch in slices(batches):
            lines = Lines(batch.column("text").to_pylist(), classes)
            lists = batch.column("wanted")
            asked = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()
            found = np.flatnonzero(np.isin(lines.row << 32 | lines.number, asked))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.row[found])), pa.array(lines.number[found].astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(lines.starts, len(lines.values)), pa.int32()), pa.array(lines.values)).take(pa.array(found))],
                names=schema.names)

    tokens = staged(asked.mapInArrow(run, schema), "candidate-tokens")
    first = tokens.toDF("first_doc", "first_line", "first_tokens")
    both = pairs.join(tokens, ["doc_id", "line"]).join(first, ["first_doc", "first_line"])
    common = F.size(F.array_intersect("tokens", "first_tokens"))
    return both.where(common >= (F.size("tokens") + F.size("first_tokens") - common) * SIMILARITY - 1e-9).select(pairs.columns)


def near_repeats(docs: DataFrame, firsts: DataFrame, classes: np.ndarray) -> DataFrame:
    """Lines (``doc_id``, ``line``), first with their set of words, that are similar to an earlier line."""
    indexed = F.when(F.col("copies") > COPIES, 1).otherwise(F.col("copies"))
    counts = firsts.where(F.size("common") > 0).select(F.explode("common").alias("word"), indexed.alias("lines")).groupBy("word").agg(
        F.sum("lines").alias("count")).where(F.col("count") > GROUP_ROWS)
    crowded = {r["word"]: ceil(2 * r["count"] / GROUP_ROWS) for r in counts.collect()}  # few words can be so common
    copied = firsts.where(F.col("copies") > COPIES).select("words", "first.doc_id", "first.line").toArrow()
    entries = index_entries(docs, classes, crowded, copied)
    own = firsts.select("first.doc_id", "first.line")
    pairs = staged(candidates(entries.withColumn("asks", F.lit(True)), FIRST_CANDIDATES).join(own, ["doc_id", "line"]), "line-pairs")
    found = staged(similar(pairs, docs, classes).select("doc_id", "line").distinct(), "near-repeats")
    open_ = staged(pairs.where("more").select("doc_id", "line").distinct().join(found, ["doc_id", "line"], "left_anti"), "open-lines")
    if open_.isEmpty():
        return found
    # Only the words of the open lines matter now.
    texts = with_lists(docs, open_.select("doc_id").distinct(), "left_semi")
    words = staged(index_entries(texts, classes, {}).join(open_, ["doc_id", "line"]).select("word").distinct(), "open-words")
    if words.count() <= SENT_WORDS:
        entries = index_entries(docs, classes, crowded, copied, words.toArrow()["word"].to_numpy())
    asking = entries.join(open_.withColumn("asks", F.lit(True)), ["doc_id", "line"], "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
    return found.union(similar(staged(candidates(asking, None), "line-pairs"), docs, classes).select("doc_id", "line")).distinct()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that are similar to an earlier line of the corpus, and
    two new columns, ``n_lines`` and ``n_removed``.

    Lines are sets of words, upper and lower case alike, in the order of ``doc_id`` and place in the
    text; similar means a Jaccard similarity of 0.8 or more. Lines without a word stay. Rows that
    repeat an id count as one document. Rows without an id or text stay as they are and remove
    nothing; their counts are 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    classes = frequency_classes(texts)
    sets = staged(line_sets(texts, classes), "line-sets")
    firsts = staged(sets.where("words is not null").groupBy("words").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"), F.any_value("common").alias("common")), "first-lines")
    near = near_repeats(texts, firsts, classes).withColumn("near", F.lit(True))
    marked = sets.select("doc_id", "line", "words").join(firsts.select("words", "first"), "words", "left").join(near, ["doc_id", "line"], "left")
    gone = F.coalesce(F.col("near"), F.lit(False)) | F.coalesce(F.struct("doc_id", "line") != F.col("first"), F.lit(False))
    lines, n, removed = free_names(docs, "kept_lines", "n_lines", "n_removed")
    kept = staged(marked.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(~gone, F.col("line")))).alias(lines),
        F.countDistinct(F.when(gone, F.col("line"))).alias(removed)).where(F.col(removed) > 0), "kept-lines")
    all_lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rest = let(F.split("text", "\n"), lambda each: F.transform(lines, lambda i: F.get(each, i)))
    text = F.when(F.col(removed) > 0, F.array_join(rest, "\n")).otherwise(F.col("text")).alias("text")
    known = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    return with_lists(docs, kept, "left", lines).select(
        *[text if c == "text" else F.col(c) for c in docs.columns],
        F.when(known, F.size(all_lines)).otherwise(0).cast("long").alias(n), F.coalesce(F.col(removed), F.lit(0)).alias(removed))
