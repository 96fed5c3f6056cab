"""Quality rules and source mixing against plain Python on small tables."""

import re
from collections import Counter

import pytest

from quarry.llm import mixing, rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, taken string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, "x", "y") for i, t, s in rows], SCHEMA)


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


# Made-up texts for this test.
TEXTS = [None, "", "   \n\t ", "one", "a b c a b c", "a b c a b", "x x x x x x", "über naïve 日本語 𠮷", "l1\nl1\n\nl1 \nl2 #$|<", "a b c",
         "the cat sat on the mat and the cat sat on the sofa " * 12, " ".join(f"w{i} of" for i in range(400)), "z " * 5000]


def test_counts_match_plain_python(spark):
    got = {r["doc_id"]: r for r in rules.judged(documents(spark, [(i, t, "s") for i, t in enumerate(TEXTS)])).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, want = got[i], measured(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_prose_is_kept_and_symbols_are_not(spark):
    prose = " ".join(f"the river{i} runs to a town{i}" for i in range(30))
    junk = " ".join(f"the$$$ river{i}*** runs&&& town{i}" for i in range(30))
    got = {r["doc_id"]: r["kept"] for r in rules.judged(documents(spark, [(1, prose, "s"), (2, junk, "s"), (2, junk, "s")])).collect()}
    assert got == {1: True, 2: False}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert rules.judged(empty).count() == 0
    assert mixing.mix_plan(empty).count() == 0
    assert mixing.mixed(empty).columns == empty.columns


def targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = [s for s in order if s not in full]
        level = (budget - sum(2 * sizes[s] for s in full)) / max(sum(weight[s] for s in rest), 1e-9)
        over = {s for s in rest if level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


@pytest.fixture(scope="module")
def sources(spark):
    rows = []
    for k, (source, n) in enumerate({"a": 600, "b": 50, "B": 80, "é": 3, None: 120, "z": 1}.items()):
        rows += [(1000 * k + i, "word " * (1 + i * 7 % 40), source) for i in range(n)]
    return documents(spark, [*rows, (None, "no id", "a"), (9001, None, "a"), (9002, "", "empty")])


def test_sources_reach_their_targets(spark, sources):
    first, again = (sorted(map(tuple, mixing.mix_plan(sources).collect()), key=str) for _ in range(2))
    assert first == again
    plan = mixing.mix_plan(sources).join(sources.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in plan:
        sizes[r["source"]] += r["size"]
    want = targets(dict(sizes) | {"a": sizes["a"] + 2})
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(want[r["source"]])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 44, source


def test_mix_repeats_rows_as_planned(spark, sources):
    plan = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.mix_plan(sources).collect() if r["size"]}
    mix = mixing.mixed(sources)
    assert mix.columns == sources.columns
    assert Counter(r["doc_id"] for r in mix.collect()) == Counter({i: n for i, n in plan.items() if n})
