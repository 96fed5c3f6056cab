"""Pack documents into training sequences, each filled with lexical neighbours of its first one."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quarry.llm.common import staged
from quarry.llm.grams import light_slices, slices
from quarry.llm.vocabulary import text_ids
from quarry.session import ship_package

#: Documents of one index shard. Neighbours are looked for within a shard, which holds documents with the
#: same telling terms.
SHARD_ROWS = 1024

#: Terms of more than one in so many documents of a shard are scored as a matrix, so many terms at a time.
COMMON, BLOCK = 16, 1024

#: Usual BM25 constants: saturation of repeated terms, and weight of the document's length.
K1, B = 1.2, 0.75


def token_ids(ranks_file: bytes, text: str | None) -> np.ndarray:
    """The ids of a whole text, with 0 as its end."""
    return np.append(text_ids(ranks_file, text or ""), 0).astype("<u4")


class Corpus(NamedTuple):
    """How many documents hold each term, the number of documents and their mean length."""

    df: np.ndarray
    size: int
    mean: float


def terms_of(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of occurrences, in this order, for ``docs`` given as token ids."""
    ids = np.concatenate(docs)
    bits = int(ids.max(initial=0)).bit_length()
    kind = np.uint32 if len(docs) << bits < 1 << 32 else np.uint64
    keys = np.repeat(np.arange(len(docs), dtype=kind) << kind(bits), [len(d) for d in docs])
    keys |= ids.astype(kind, copy=False)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    found = keys[first].astype(np.int64)
    return found >> bits, found & (1 << bits) - 1, np.diff(first, append=len(keys))


def document_counts(docs: list[np.ndarray], vocabulary: int = 0) -> np.ndarray:
    """How many of ``docs``, given as token ids, hold each term."""
    return np.bincount(terms_of(docs)[1], minlength=vocabulary)


def postings(docs: list[np.ndarray], corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and BM25 weight of all telling terms of ``docs``, document by document.

    A term of one document finds nothing, one of half the documents tells nothing.
    """
    doc, term, tf = terms_of(docs)
    size = np.array([len(ids) for ids in docs], dtype=np.float64)
    df = corpus.df[term]
    telling = (df > 1) & (2 * df < corpus.size)
    doc, term, tf, df = doc[telling], term[telling], tf[telling], df[telling]
    idf = np.log((corpus.size - df + 0.5) / (df + 0.5))
    return doc, term, idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[doc] / corpus.mean))


def weightiest(doc: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Where the greatest weight of each document stands, the first of equal ones; ``doc`` is in order."""
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    if not len(starts):
        return starts
    greatest = np.repeat(np.maximum.reduceat(weight, starts), np.diff(starts, append=len(doc)))
    at = np.flatnonzero(weight == greatest)
    return at[np.diff(doc[at], prepend=-1) > 0]


def top_terms(doc: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """The two weightiest terms of each of ``size`` documents as one number; 0 stands for none."""
    out = np.zeros(size, dtype=np.int64)
    for shift in (32, 0):
        at = weightiest(doc, weight)
        out[doc[at]] |= term[at] + 1 << shift
        doc, term, weight = (np.delete(x, at) for x in (doc, term, weight))
    return out


class Shard:
    """A BM25 inverted index over some documents, given as token ids, of a ``corpus`` (default: just these).

    ``common`` holds what the terms of many documents add to the score of each pair, from products of
    matrices; the lists of the other terms are short and are read for each seed.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus | None = None):
        corpus = corpus or Corpus(document_counts(docs), len(docs), float(np.mean([len(ids) for ids in docs])))
        doc, term, weight = postings(docs, corpus)
        self.size = len(docs)
        held = np.bincount(term, minlength=1)
        self.common = np.zeros((self.size, self.size), dtype=np.float32)
        often = np.flatnonzero(held > max(1, self.size // COMMON))
        place = np.full(len(held), -1)
        place[often] = np.arange(len(often))
        column = place[term]
        for start in range(0, len(often), BLOCK):
            here = (column >= start) & (column < start + BLOCK)
            weights = np.zeros((self.size, min(BLOCK, len(often) - start)), dtype=np.float32)
            weights[doc[here], column[here] - start] = weight[here]
            self.common += (weights > 0).astype(np.float32) @ weights.T
        rare = (column < 0) & (held[term] > 1)
        doc, weight = doc[rare], weight[rare]
        terms, self.term = np.unique(term[rare], return_inverse=True)
        self.of_doc = np.searchsorted(doc, np.arange(self.size + 1))
        by_term = np.argsort(self.term, kind="stable")
        self.doc, self.weight = doc[by_term], weight[by_term]
        self.of_term = np.searchsorted(self.term[by_term], np.arange(len(terms) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for the terms of ``seed``."""
        terms = self.term[self.of_doc[seed]:self.of_doc[seed + 1]]
        first, n = self.of_term[terms], self.of_term[terms + 1] - self.of_term[terms]
        if not len(n):
            return self.common[seed]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return self.common[seed] + np.bincount(self.doc[at], self.weight[at], self.size)


def filled(lengths: list[int], index: Shard, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that use each document once.

    A sequence opens with what the last one cut off, or else with the best unused neighbour, and
    takes unused neighbours of that seed, best first, until it is full. The last sequence is cut at
    powers of two, so that it needs no padding.
    """
    unused = np.ones(len(lengths), dtype=bool)
    doc, start, sequence, offset, seed, scores, last = 0, 0, 0, 0, 0, None, []
    unused[0] = False
    while True:
        take = min(window - offset, lengths[doc] - start)
        last.append((doc, start, take))
        start, offset = start + take, offset + take
        if offset == window:
            at = 0
            for d, s, n in last:
                yield d, s, n, sequence, at
                at += n
            sequence, offset, last = sequence + 1, 0, []
            if seed != doc:
                seed, scores = doc, None
        if start == lengths[doc]:
            if not unused.any():
                break
            scores = index.scores(seed) if scores is None else scores
            doc, start = int(np.where(unused, scores, -1.0).argmax()), 0
            unused[doc] = False
            if offset == 0:
                seed, scores = doc, None
    room = 1 << (offset.bit_length() - 1) if offset else 0
    at = 0
    for d, s, n in last:
        while n:
            take = min(n, room - at)
            yield d, s, take, sequence, at
            s, n, at, offset = s + take, n - take, at + take, offset - take
            if at == room:
                sequence, at = sequence + 1, 0
                room = 1 << (offset.bit_length() - 1) if offset else 0


def id_type(vocabulary: int) -> str:
    """The shortest type for the ids of a vocabulary; staged and shuffled ids take half the room if 16 bits do."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def unpacked(batch: pa.RecordBatch, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), dtype=kind) for ids in batch.column("ids")]


def corpus_of(tokens: DataFrame, vocabulary: int) -> Corpus:
    """Counts over all documents (``ids``); they have one number for each term of the vocabulary."""
    kind = id_type(vocabulary)

    def run(batches):
        df = np.zeros(vocabulary, dtype=np.int64)
        for batch in light_slices(batches):
            df += document_counts(unpacked(batch, kind), vocabulary)
        term = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(df[term])], names=["term", "df"])

    schema = StructType([StructField("term", LongType()), StructField("df", LongType())])
    counts = tokens.select("ids").mapInArrow(run, schema).groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(vocabulary, dtype=np.int64)
    df[counts["term"].to_numpy()] = counts["df"].to_numpy()
    size, mean = tokens.agg(F.count("ids"), F.avg(F.octet_length("ids") / np.dtype(kind).itemsize)).first()
    return Corpus(df, size, mean or 1.0)


def by_content(tokens: DataFrame, corpus: Corpus) -> DataFrame:
    """``tokens`` in an order that brings documents with the same telling terms together.

    The first terms are ones that enough documents for a shard have; rarer ones order the documents
    that agree in these, however many they are. The terms are staged, since sorting by ranges reads its
    input twice.
    """
    kind = id_type(len(corpus.df))
    schema = StructType([*tokens.schema, StructField("topic", LongType()), StructField("detail", LongType())])

    def run(batches):
        for batch in light_slices(batches):
            doc, term, weight = postings(unpacked(batch, kind), corpus)
            often = corpus.df[term] >= SHARD_ROWS
            topic = top_terms(doc[often], term[often], weight[often], batch.num_rows)
            detail = top_terms(doc, term, weight, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topic), pa.array(detail)], names=schema.names)

    order = ["topic", "detail", "doc_id"]
    telling = staged(tokens.mapInArrow(run, schema), "telling-terms", compression="zstd")
    return telling.repartitionByRange(*order).sortWithinPartitions(*order).select(tokens.columns)


PIECES = [StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType()),
          StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType())]


def packed(docs: DataFrame, ranks_path: str, window: int = 1024) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` and ``length`` in its token ids, the
    ``ids`` themselves (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ranks_path`` names a byte-pair vocabulary as ranked tokens. Id 0 ends each document, so a null
    or empty text is one token. Repeated rows are packed one by one. Sequences hold ``window`` (a
    power of two) ids, or a smaller power of two at the end of an index shard. Only
    ``doc_id`` and ``text`` are read. Documents with the same telling terms meet in one shard,
    wherever they stand in the input.
    """
    ranks_file = Path(ranks_path).read_bytes()
    vocabulary = len(ranks_file.splitlines()) + 1
    kind = id_type(vocabulary)
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"], *PIECES])
    encoded = StructType([docs.schema["doc_id"], StructField("ids", BinaryType())])

    def encode(batches):
        for batch in light_slices(batches):
            ids = [token_ids(ranks_file, t).astype(kind).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=encoded.names)

    tokens = staged(docs.select("doc_id", "text").mapInArrow(encode, encoded), "token-ids", compression="zstd")
    corpus = corpus_of(tokens, vocabulary)

    def run(batches):
        next_id = TaskContext.get().partitionId() << 40
        for batch in slices(batches, SHARD_ROWS):
            ids = unpacked(batch, kind)
            lengths = [len(x) for x in ids]
            rows = list(filled(lengths, Shard(ids, corpus), window))
            doc, start, length, sequence, offset = (np.array(c, dtype=np.int64) for c in zip(*rows))
            pieces = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()),
                 pa.array(np.array(lengths)[doc]), pa.array(sequence + next_id), pa.array(offset)], names=schema.names)
            next_id += int(sequence[-1]) + 1

    return by_content(tokens, corpus).mapInArrow(run, schema)
