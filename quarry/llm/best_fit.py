"""Pack documents into as few sequences as possible, cutting only those longer than a sequence."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quarry.llm.common import free_names
from quarry.llm.grams import light_slices
from quarry.llm.vocabulary import text_ids
from quarry.session import ship_package

#: Pieces that one task packs together. Each such share leaves about one sequence that is not full.
SHARE_ROWS = 20_000

#: Exchanges that the search of one share may make. Sizes that fit badly together allow a great many, each
#: of little use.
EXCHANGES = 2000


def fewest(sizes: np.ndarray, window: int) -> int:
    """A number of sequences that no packing of ``sizes`` can go below.

    For any limit k up to half a window, pieces over window - k fill a sequence alone, other pieces over
    half a window have one each, and those from k on need what room is left there or more sequences.
    """
    count = np.bincount(sizes, minlength=window + 1)
    n, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(window + 1)))
    half = window // 2
    k = np.arange(half + 1)
    large = n[-1] - n[half + 1]
    sharing, filled = n[window - k + 1] - n[half + 1], total[window - k + 1] - total[half + 1]
    over = total[half + 1] - total[k] - (sharing * window - filled)
    return int((large + np.maximum(0, -(-over // window))).max())


def placed(sizes: np.ndarray, window: int) -> list[list[int]]:
    """Sequences as lists of pieces: each piece, longest first, goes where it leaves the least room."""
    out, by_room, rooms = [], [[] for _ in range(window + 1)], 0  # bit r of rooms: a sequence has room r
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            out[at].append(piece)
        else:
            room, at = window, len(out)
            out.append([piece])
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << room - size
    return out


class OpenBins:
    """Sequences with room, and exchanges between them that fill one at the cost of the emptiest.

    ``key`` holds bin * 2 * (window + 1) + size of every piece, in order, with an empty piece in each bin.
    An exchange gives one piece for two; with empty pieces that is also one for one, or a move.
    """

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, window: int):
        self.bins, self.sizes, self.window, self.span = bins, sizes, window, 2 * (window + 1)
        self.fill = np.array([sizes[b].sum() for b in bins], dtype=np.int64)
        flat = [(i, piece) for i, b in enumerate(bins) for piece in b]
        at = np.array([i for i, _ in flat] + list(range(len(bins))), dtype=np.int64)
        piece = np.array([p for _, p in flat] + [-1] * len(bins), dtype=np.int64)
        key = at * self.span + np.where(piece < 0, 0, sizes[piece])
        order = np.argsort(key, kind="stable")
        self.key, self.piece = key[order], piece[order]

    def exchange(self, source: int, given: int) -> tuple[int, list[int]] | None:
        """The bin that ``given`` fills best and the pieces it gets back, if that raises the squared fill."""
        size = int(self.sizes[given])
        at, first = np.divmod(self.key, self.span)
        other = np.searchsorted(self.key, self.key - 2 * first + size) - 1  # the longest second piece that leaves a gain
        other -= (other == np.arange(len(other))) & (self.piece >= 0)       # a piece is given once
        second = self.key[other] - at * self.span
        gain = size - first - second
        ok = ((first < size) & (second >= 0) & (gain > 0) & (gain <= self.window - self.fill[at])
              & (gain > self.fill[source] - self.fill[at]) & (at != source))
        if not ok.any():
            return None
        best = np.where(ok, self.window - self.fill[at] - gain, self.window + 1).argmin()
        return int(at[best]), [int(p) for p in (self.piece[best], self.piece[other[best]]) if p >= 0]

    def transfer(self, pieces: list[int], old: int, new: int) -> None:
        for piece in pieces:
            size = int(self.sizes[piece])
            start = np.searchsorted(self.key, old * self.span + size)
            i = start + int((self.piece[start:] == piece).argmax())
            self.key, self.piece = np.delete(self.key, i), np.delete(self.piece, i)
            i = np.searchsorted(self.key, new * self.span + size)
            self.key, self.piece = np.insert(self.key, i, new * self.span + size), np.insert(self.piece, i, piece)
            self.bins[old].remove(piece)
            self.bins[new].append(piece)
            self.fill[old] -= size
            self.fill[new] += size

    def empty_some(self, surplus: int) -> None:
        """Take from the emptiest sequences until ``surplus`` of them are empty or exchanges stop helping."""
        stuck, order, left = set(), [], EXCHANGES  # stuck: sizes that found no exchange since the last one
        while surplus and left:
            order = order or np.argsort(-self.fill, kind="stable")[:np.count_nonzero(self.fill)].tolist()
            source = order.pop()
            for given in sorted(self.bins[source], key=lambda p: -self.sizes[p]):
                found = None if int(self.sizes[given]) in stuck else self.exchange(source, given)
                if found:
                    self.transfer([given], source, found[0])
                    self.transfer(found[1], found[0], source)
                    stuck, order = set(), []
                    surplus, left = surplus - (not self.bins[source]), left - 1
                    break
                stuck.add(int(self.sizes[given]))
            else:
                if not order:
                    return


def sequences(sizes: np.ndarray, window: int) -> list[list[int]]:
    """Pieces of at most ``window`` tokens as few sequences.

    A best-fit placement comes first. Then documents are exchanged between sequences with room, always
    towards a larger sum of squared fills, until the surplus sequences are empty or nothing helps.
    """
    bins = placed(sizes, window)
    surplus = len(bins) - fewest(sizes, window)
    if surplus > 0:
        room = [int(sizes[b].sum()) < window for b in bins]
        loose = OpenBins([b for b, r in zip(bins, room) if r], sizes, window)
        loose.empty_some(surplus)
        bins = [b for b, r in zip(bins, room) if not r] + [b for b in loose.bins if b]
    return bins


def cut(docs: DataFrame, ranks_path: str, window: int = 2048) -> DataFrame:
    """The token ids of every document in pieces of at most ``window``: ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids`` (little-endian, 32 bits each).

    Id 0 ends each document, so a null or empty text is one token. Only the first piece of a document can
    be shorter than ``window``. Repeated rows are cut one by one. ``ranks_path`` names a byte-pair
    vocabulary as ranked tokens.
    """
    ranks_file = Path(ranks_path).read_bytes()
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"], StructField("piece", LongType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])

    def run(batches):
        for batch in light_slices(batches):
            rows = []
            for doc, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(text_ids(ranks_file, text or ""), 0).astype("<u4")
                edges = [0, *range((len(ids) - 1) % window + 1, len(ids) + 1, window)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            doc, piece, start, length, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with the sequence (``sequence_id``) and the place there (``offset``) of each.

    ``pieces`` needs a column ``length``, from 1 to ``window``; all others are carried along, and so travel
    to the tasks that pack. It is read twice. Rows are dealt out evenly, whatever they hold, so no document or
    source can burden one task. A name that is taken gets underscores after it.
    """
    ship_package(pieces.sparkSession)
    names = free_names(pieces, "sequence_id", "offset")
    schema = StructType([*pieces.schema, *[StructField(n, LongType()) for n in names]])

    def run(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table.column("length").to_numpy().astype(np.int64)
        bins = sequences(sizes, window)
        order = np.concatenate(bins)
        first = np.cumsum([0, *map(len, bins)])
        number = np.repeat(np.arange(len(bins)), np.diff(first))
        before = np.cumsum(sizes[order]) - sizes[order]
        offset = before - before[first[:-1]][number]
        number += TaskContext.get().partitionId() << 40
        out = table.take(pa.array(order)).append_column(names[0], pa.array(number)).append_column(names[1], pa.array(offset))
        yield from out.to_batches(max_chunksize=10_000)

    shares = -(-pieces.count() // SHARE_ROWS)
    return pieces.repartition(max(shares, 1)).mapInArrow(run, schema)
