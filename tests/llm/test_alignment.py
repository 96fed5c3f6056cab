"""Token alignment against a plain computation with byte offsets."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.vocabulary import token_bytes

ODD = [None, "", " ", "a", "  a  b ", "\n\n\t", "<|endoftext|> x <s>", "has ▁ in it", "nul \x00 byte", "日本𠮷語é" * 30, "word " * 3000, "x" * 900,
       *["the same text again"] * 4]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(5)
    return [*ODD, *["".join(rng.choice([*"ab \né<s>Ａ𠮷'sl12", " the", "tion", " under"]) for _ in range(rng.randint(0, 80)))
                    for _ in range(60)]]


def plain(texts):
    """Groups as lists of ids of both sides, and the links of each text."""
    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    a_bytes = {i: t for t, i in token_bytes(open(path("byte_bpe_50k.tiktoken"), "rb").read()).items()}
    for text in texts:
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        b_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            yield [], []
            continue
        a_ends, b_ends = list(accumulate(len(a_bytes[i]) for i in a)), list(accumulate(map(len, b_bytes)))
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        yield ([([i for i, e in zip(a, a_ends) if lo < e <= hi], [i for i, e in zip(b, b_ends) if lo < e <= hi])
                for lo, hi in zip(cuts, cuts[1:])],
               [(i, j) for i, e in zip(a, a_ends) for j, f in zip(b, b_ends) if e == f])


def test_groups_follow_pointers_to_a_common_end():
    a, b = alignment.groups(np.array([1, 4, 6, 9, 12]), np.array([1, 5, 8, 12]))
    assert (a.tolist(), b.tolist()) == ([0, 1, 1, 1, 1], [0, 1, 1, 1])


@pytest.mark.parametrize("sent", [1_000_000, 40, 1])
def test_alignment_equals_plain_computation(spark, documents, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    rows = texts()
    want = list(plain(rows))
    counts = Counter(link for _, links in want for link in links)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    docs = documents(list(enumerate(rows))).repartition(3)
    summaries = alignment.summarised(docs, path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")).cache()
    got = {r["doc_id"]: r for r in alignment.rated(summaries).collect()}
    assert len(got) == len(rows)
    for i, (groups, links) in enumerate(want):
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert got[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
            "n_links": len(links), "n_best": sum(counts[x] == best[x[1]] for x in links), "count_sum": sum(counts[x] for x in links),
            "groups_sha256": hashlib.sha256(spelled.encode()).hexdigest() if groups else ""}


def test_tokens_and_their_groups(spark, documents):
    (row,) = alignment.aligned(documents([(7, "an odd  wordlet")]), path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")).collect()
    a, a_groups, b, b_groups = (np.frombuffer(row[c], "<u4").tolist() for c in alignment.ALIGNED)
    ((groups, _),) = plain(["an odd  wordlet"])
    assert (a, b) == ([i for x, _ in groups for i in x], [i for _, y in groups for i in y])
    assert a_groups == [n for n, (x, _) in enumerate(groups) for _ in x] and b_groups == [n for n, (_, y) in enumerate(groups) for _ in y]


def test_no_documents(documents):
    found = alignment.summarised(documents([]), path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model"))
    assert alignment.rated(found).collect() == []
