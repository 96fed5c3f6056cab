"""Tokens, packing, trained classifiers and neighbours: libraries, round trips and held-out accuracy."""

import os
import random

import numpy as np
import pytest

from quarry.llm import language, neighbours, packing, tokens, toxicity

ODD = [None, "", " ", "  a  b ", "\n\n\t", "<|endoftext|> x", "<s>▁é\x00", "日本𠮷語" * 50, "word " * 9000, "x" * 5000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(n=80):
    """Random strings of characters that tokenizers treat in special ways."""
    rng = random.Random(1)
    return ["".join(rng.choice([*"ab \n\té<s>▁Ａ𠮷'sl12\r　", " the", "<|endoftext|>"]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_token_counts(spark, documents):
    from sentencepiece import SentencePieceProcessor
    texts = [*ODD, *mixed_texts()]
    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = tokens.counted(documents(list(enumerate(texts))), vocabulary("piece_bpe_32k.model"), limit=50, keep=["doc_id"]).collect()
    want = [len(library.encode(t or "")) for t in texts]
    assert [(r["n_tokens"], r["over_limit"]) for r in sorted(got)] == [(n, n > 50) for n in want]


def test_packing_is_a_round_trip_without_padding(spark, documents):
    from tokenizers import Tokenizer
    texts = [*ODD, *mixed_texts(300), *["the same text " * 40] * 5]
    rows = packing.packed(documents(list(enumerate(texts))), vocabulary("byte_bpe_50k.tiktoken")).collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        ids = [x for _, _, part, _ in own for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [start for start, *_ in own] == [0, *np.cumsum([n for _, n, *_ in own])[:-1]]
        assert all(n == len(ids) for *_, n in own)
    for parts in sequences.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert [at for at, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert total in {1 << i for i in range(11)}


def test_neighbouring_texts_share_a_sequence():
    shard = packing.Shard([np.array(x) for x in ([1, 2, 3, 4], [5, 6, 7], [9, 9], [2, 3, 11], [5, 6, 12], [13])])
    assert set(shard.scores(0).argsort()[::-1][:2]) == {0, 3}
    assert shard.scores(5).tolist() == [0] * 6


def test_scores_are_those_of_bm25():
    """Made-up token ids, some in most documents and many in a few; every pair is scored term by term."""
    draw = np.random.default_rng(5)
    docs = [np.minimum(draw.zipf(1.3, draw.integers(1, 80)), 900).astype("<u2") for _ in range(120)]
    shard, mean = packing.Shard(docs), np.mean([len(d) for d in docs])
    df = {t: sum(t in d for d in docs) for t in np.unique(np.concatenate(docs))}
    telling = {t: np.log((120 - n + 0.5) / (n + 0.5)) for t, n in df.items() if 1 < n < 60}
    assert len(shard.term) and shard.common.any()  # rare and common terms are scored in different ways
    for seed in range(0, 120, 7):
        want = [sum(telling[t] * (d == t).sum() * 2.2 / ((d == t).sum() + 1.2 * (0.25 + 0.75 * len(d) / mean))
                    for t in np.unique(docs[seed]) if t in telling) for d in docs]
        np.testing.assert_allclose(shard.scores(seed), want, rtol=1e-4, atol=1e-4)


def test_related_texts_meet_from_all_over_the_input(spark, documents, monkeypatch):
    """Texts on 40 made-up topics; those of one topic are far apart in the table."""
    monkeypatch.setattr(packing, "SHARD_ROWS", 16)
    rng = random.Random(9)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(40 * 6)]
    rows = [(i, " ".join(rng.choices(names[i % 40 * 6:i % 40 * 6 + 6], k=20))) for i in range(800)]
    sequences = {}
    for r in packing.packed(documents(rows), vocabulary("byte_bpe_50k.tiktoken"), window=256).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["doc_id"] % 40))
    topics = [[topic for _, topic in sorted(parts)] for parts in sequences.values()]
    pairs = [a == b for own in topics for a, b in zip(own, own[1:])]
    assert sum(pairs) > 0.7 * len(pairs) > 100


# Made-up languages: each is a set of syllables.
SYLLABLES = {lang: ["".join(random.Random(f"{lang}{i}").choices(letters, k=3)) for i in range(14)]
             for lang, letters in {"xa": "abcdefghi", "xb": "abcijklmno", "xc": "iopqrsté"}.items()}


def sentence(rng, lang, n=90):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_language_on_held_out_texts(spark, documents):
    rng = random.Random(4)
    learn = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "xa"), ("text", None), ("", "xb"), ("123", "xb")]
    model = language.fit(spark.createDataFrame(learn, "text string, label string"))
    asked = [(lang, sentence(rng, lang)) for lang in SYLLABLES for _ in range(20)]
    odd = [None, "", "12 !?", "Ü", "".join(chr(0x4E00 + i) for i in range(600))]
    out = language.identified(documents(list(enumerate([t for _, t in asked] + odd))), model)
    assert out.columns == [*documents([]).columns, "lang_pred", "score_", "rejected"]
    got = [(r["lang_pred"], r["score_"], r["rejected"]) for r in sorted(out.collect(), key=lambda r: r["doc_id"])]
    assert [lang for lang, *_ in got[:60]] == [lang for lang, _ in asked]
    assert not any(rejected for *_, rejected in got[:60])
    assert got[60:63] == [("und", 0.0, True)] * 3
    assert got[63][0] in SYLLABLES and not got[63][2] and got[64][2]


def test_language_without_training_texts(spark, documents):
    model = language.fit(spark.createDataFrame([], "text string, label string"))
    assert [r["lang_pred"] for r in language.identified(documents([(1, "text")]), model).collect()] == ["und"]


def test_toxicity_on_held_out_texts(spark, documents):
    """Made-up insults in made-up prose."""
    rng = random.Random(6)
    def text(toxic):
        words = sentence(rng, "xa", 60).split()
        words.insert(rng.randrange(60), rng.choice(["blorgface", "zugwit"])) if toxic else None
        return " ".join(words)
    truth = [i % 4 == 0 for i in range(500)]
    docs = documents([(i, text(t)) for i, t in enumerate(truth)] + [(900, None), (901, "")])
    labels = [(i, int(t)) for i, t in enumerate(truth) if i < 400] + [(0, 1), (None, 1), (5, None), (900, 1), (7777, 0)]
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.scored(docs, model, keep=["doc_id"]).collect()}
    assert [bool(got[i]["predicted"]) for i in range(400, 500)] == truth[400:]
    assert got[900]["score"] == got[901]["score"] and got[900]["predicted"] == 0
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scored(docs, none).where("predicted = 1").count() == 0


def test_toxicity_of_many_rare_insults(spark, documents):
    """Made-up insults, each in about one of fifty toxic texts."""
    rng = random.Random(7)
    insults = ["".join(rng.choices("pqrstuvwyz", k=9)) for _ in range(50)]
    truth = [i % 2 == 0 for i in range(1400)]
    docs = documents([(i, f"{sentence(rng, 'xa', 30)} {rng.choice(insults) if t else ''} {sentence(rng, 'xa', 30)}") for i, t in enumerate(truth)])
    model = toxicity.fit(docs, spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth) if i < 1200], "doc_id long, toxic int"))
    got = {r["doc_id"]: r["predicted"] for r in toxicity.scored(docs, model, keep=["doc_id"]).collect()}
    assert sum(got[i] for i in range(1200, 1400, 2)) >= 95
    assert sum(got[i] for i in range(1201, 1400, 2)) <= 5


@pytest.mark.parametrize("block", [20_000, 150])
def test_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", block // 10)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 24)) + rng.integers(0, 5, (1500, 1))
    x[:400] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, [1.0] * 24), (5005, [float("inf")] * 24), (5006, [])]
    table = spark.createDataFrame([*rows, *odd], "id long, vector array<double>")
    got = neighbours.nearest(table, table.where("id % 50 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 50))
    hits = 0
    for q, pairs in found.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), far))[:10]) & {i for i, _ in pairs})
        assert len(pairs) == 10 and all(score == pytest.approx(far[i]) for i, score in pairs)
    assert hits >= 0.9 * 10 * len(found)
    few = table.where("id in (3, 700, 900, 5000)")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(table.where("id < 0"), table.where("id < 0")).count() == 0


def test_signs_and_numbers_have_no_language():
    assert not any(language.LETTER.search(t) for t in ["½ ²", "12 _ -", "٣", "→", " \n"])
    assert all(language.LETTER.search(t) for t in ["a", "é", "語", "1b"])
