"""Packing into few sequences: exact round trips, capacities, and exchanges that empty a sequence."""

import os
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import best_fit
from quarry.llm.vocabulary import text_ids

ODD = [None, "", " ", "a b", "<|endoftext|> x", "日本𠮷語" * 50, "word " * 9000, "x" * 5000, "same text " * 40, "same text " * 40]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def least_bins(sizes, window):
    """Brute force: the fewest sequences over all ways to add the pieces one by one."""
    states = {()}
    for size in sorted(sizes, reverse=True):
        states = {tuple(sorted((*s[:i], s[i] + size, *s[i + 1:]))) for s in states for i in range(len(s)) if s[i] + size <= window} | {
            tuple(sorted((*s, size))) for s in states}
    return min(map(len, states))


def test_nearly_always_as_few_as_brute_force():
    rng = np.random.default_rng(3)
    found = best = 0
    for _ in range(150):
        sizes = rng.integers(1, 9, rng.integers(1, 9))
        bins = best_fit.sequences(sizes, 12)
        assert sorted(p for b in bins for p in b) == list(range(len(sizes)))
        assert all(sizes[b].sum() <= 12 for b in bins)
        wanted = least_bins(sizes.tolist(), 12)
        assert best_fit.fewest(sizes, 12) <= wanted
        found, best = found + len(bins), best + wanted
    assert found <= 1.01 * best


def test_exchanges_empty_a_sequence():
    """Longest first, these pieces take three sequences of ten; two are enough."""
    sizes = np.array([5, 4, 4, 3, 2, 2])
    assert len(best_fit.placed(sizes, 10)) == 3
    assert len(best_fit.sequences(sizes, 10)) == 2


def test_pieces_are_whole_documents_in_order(spark, documents):
    rows = list(enumerate([*ODD, *["some words here " * n for n in range(1, 60)]]))
    pieces = best_fit.cut(documents(rows), vocabulary("byte_bpe_50k.tiktoken"), 256)
    out = best_fit.packed(pieces.withColumnRenamed("start", "offset"), 256).collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for doc, own in groupby(sorted(out, key=lambda r: (r["doc_id"], r["piece"])), lambda r: r["doc_id"]):
        own = list(own)
        ids = [x for r in own for x in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == [*library.encode(rows[doc][1] or "", add_special_tokens=False).ids, 0]
        assert [r["offset"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert [r["length"] for r in own[1:]] == [256] * (len(own) - 1)
    for _, own in groupby(sorted(out, key=lambda r: (r["sequence_id"], r["offset_"])), lambda r: r["sequence_id"]):
        own = list(own)
        assert [r["offset_"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert sum(r["length"] for r in own) <= 256
    assert len({r["sequence_id"] for r in out}) <= -(-sum(r["length"] for r in out) // 256) + 1


def test_no_documents(documents):
    assert best_fit.packed(best_fit.cut(documents([]), vocabulary("byte_bpe_50k.tiktoken"))).collect() == []


def test_very_long_runs_of_white_space():
    ranks = open(vocabulary("byte_bpe_50k.tiktoken"), "rb").read()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for text in ["a" + " " * 2_000_000 + "b", "x" + "\n" * 1_200_000]:
        assert text_ids(ranks, text).tolist() == library.encode(text, add_special_tokens=False).ids
