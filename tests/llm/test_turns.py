"""Conversation repair against brute force over all edits. All turns are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from quarry.llm import turns

TEXTS = ["Yes.", "No!", "Why?", "so then", "", " \n", "Well. ", "end", None]


def conversations(n, longest, seed):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    return [(c, rng.choice([None, *range(9)]) if rng.random() < 0.2 else t, rng.choice(roles),
             rng.choice(TEXTS) if rng.random() < 0.5 else f"Text {rng.randint(0, 99)}.") for c in range(n) for t in range(rng.randint(1, longest))]


def by_hand(rows):
    """The report of one conversation, from its turns as (turn, role, text)."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, roles, inserts):  # roles: s, u, a of the turn before, or nothing
        options = []
        follow = "a" if roles == "u" else "u"
        if i == len(rows):
            if roles in ("", "a"):
                options.append((0, "", ()))
        else:
            cost, audit, kept = best(i + 1, roles, 2)
            options.append((cost + 4, "D" + audit, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                initial = rows[i][1][:1]
                if initial == follow or (initial == "s" and roles == ""):
                    cost, audit, kept = best(i + 1, initial, 2)
                    options.append((cost + extra, "K" + audit, (f"{rows[i][1]}:{rows[i][2]}", *kept)))
                cost, audit, kept = best(i + 1, follow, 2)
                options.append((cost + extra + 3, "R" + audit, (f"{turns.ROLES[follow]}:{rows[i][2]}", *kept)))
        if inserts:
            cost, audit, kept = best(i, follow, inserts - 1)
            options.append((cost + 3, "I" + audit, (f"{turns.ROLES[follow]}:", *kept)))
        return min(options) if options else (10 ** 6, "", ())

    cost, audit, kept = best(0, "", 2)
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in turns.FAULTS], illegal, cost,
            audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("chunk,longest", [(4096, 9), (2, 9), (3, 60)])
def test_repair_equals_brute_force(spark, monkeypatch, chunk, longest):
    monkeypatch.setattr(turns, "CHUNK_ROWS", chunk)
    rows = conversations(120 if longest < 10 else 12, longest, chunk)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in turns.reported(turns.repaired(table)).collect()}
    own = defaultdict(list)
    for conv, *row in rows:
        own[conv].append(row)
    assert got == {conv: by_hand(r) for conv, r in own.items()}


def test_edits_show_what_changes(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes."), (1, 3, "assistant", "Yes.")]
    found = turns.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place", "step")
    assert [(r["edit"], r["was"], r["role"], r["text"], r["fault"]) for r in found.collect()] == [
        ("K", "user", "user", "Hello.", None), ("I", None, "assistant", "", None), ("K", "user", "user", "Anyone?", None),
        ("K", "assistant", "assistant", "Yes.", None), ("D", "assistant", None, None, "duplicate")]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.reported(turns.repaired(empty)).collect() == []
