"""Repair the structure of conversations at the least cost: no empty, repeated or misplaced turns."""

from __future__ import annotations

import hashlib
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from quarry.llm.common import staged
from quarry.session import cut_lineage, ship_package

BLANK = " \t\n\x0b\x0c\r"
#: Turns of one conversation whose costs one step of a task computes. Longer conversations are cut.
CHUNK_ROWS = 4096

# A repaired conversation has the role initials (s?(ua)+)?. Its states: nothing yet, after the system turn, after a
# user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Costs of an edit. A truncated turn that stays costs as much again as a new role.
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
#: Cheapest way to end a conversation from each state: by inserting what is missing.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: What edits do, and how they appear in an audit. Small letters insert a turn, large ones change its role.
ROLES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}
AUDIT = {"u": "I", "a": "I", "U": "R", "A": "R", "K": "K", "D": "D"}


def row_edits(mark: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn as (edit, cost, next state), in the order of their letters in an audit.

    ``mark`` is the initial of its role, in upper case if the turn is truncated, or ``-`` if it has to go.
    """
    out = [("D", DELETE, state)]
    if mark != "-":
        extra = TRUNCATED if mark.isupper() else 0
        kept = {"s": SYSTEM if state == START else None, "u": USER if NEXT[state] == USER else None,
                "a": ASSISTANT if state == USER else None}.get(mark.lower())
        if kept is not None:
            out.append(("K", KEEP + extra, kept))
        out.append(("U" if NEXT[state] == USER else "A", REROLE + extra, NEXT[state]))
    return out


@cache
def costs_before(mark: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state on, before a turn, given those after it; the smallest is taken off.

    Differences between states are bounded, so few vectors occur and the results are remembered.
    """
    costs = [min(cost + after[to] for _, cost, to in row_edits(mark, state)) for state in range(4)]
    for _ in range(2):  # two inserted turns lead back to the same state
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    return tuple(c - min(costs) for c in costs)


@cache
def least_edits(mark: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first edits, by their letters in the audit, of all cheapest ones up to and including a turn."""
    def best(at: int, inserts: int) -> int:
        own = min(cost + after[to] for _, cost, to in row_edits(mark, at))
        return min(own, INSERT + best(NEXT[at], inserts - 1)) if inserts else own

    edits = ""
    while True:
        wanted = best(state, 2)
        options = [(AUDIT[e], e, cost + after[to], to) for e, cost, to in row_edits(mark, state)]
        options.append(("I", "u" if NEXT[state] == USER else "a", INSERT + best(NEXT[state], 2), NEXT[state]))
        _, edit, _, to = min(o for o in options if o[2] == wanted)
        edits, state = edits + edit, to
        if edit not in "ua":
            return edits, state


def backward(marks: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each turn, and after the last."""
    out = [after]
    for mark in reversed(marks):
        out.append(costs_before(mark, out[-1]))
    return out[::-1]


def traced(marks: str, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits up to each turn, from ``state`` on, and the state they lead to."""
    out = []
    for mark, costs in zip(marks, backward(marks, after)[1:]):
        edits, state = least_edits(mark, costs, state)
        out.append(edits)
    return out, state


def ordered(turns: DataFrame) -> DataFrame:
    """Turns with ``place``, which counts up through the table in the order of conversations and turns.

    Nulls in ``role`` and ``text`` become one space. Turns without a number come first; those with the same one are
    ordered by role and text. A conversation can spread over many tasks.
    """
    first = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    dealt = filled.repartitionByRange(*first, F.left("text", F.lit(32))).sortWithinPartitions(*first, "text")
    return staged(dealt.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def with_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and the first ``fault`` of each turn: blank, duplicate (role and text
    seen earlier in the conversation), truncated (does not end in ``.``, ``!`` or ``?``), or null."""
    seen = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("text")).agg(F.min("place").alias("place"))
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated"))
    return rows.select("conv_id", "place", "role", last.alias("last")).join(
        seen.select("place", F.lit(True).alias("first")), "place", "left").select("conv_id", "place", "role", fault.alias("fault"))


def chunks_of(rows: DataFrame) -> DataFrame:
    """Stretches of up to ``CHUNK_ROWS`` turns of a conversation: ``start`` (its first place) and ``marks``, and whether
    the stretch is the conversation's ``last`` and ``only`` one."""
    initial = F.left("role", F.lit(1))
    mark = (F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(F.when(initial.isin(*"sua"), initial).otherwise("x")))
    mark = F.when(F.col("fault") == "truncated", F.upper(mark)).otherwise(mark)
    chunks = rows.groupBy("conv_id", F.floor(F.col("place") / CHUNK_ROWS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", mark.alias("mark")))).alias("rows"))
    ends = rows.groupBy("conv_id").agg(F.min("place").alias("lo"), F.max("place").alias("hi"))
    final = F.col("rows")[F.size("rows") - 1]["place"] == F.col("hi")
    return chunks.join(ends, chunks["conv_id"].eqNullSafe(ends["conv_id"])).select(
        chunks["conv_id"], F.col("rows")[0]["place"].alias("start"), F.array_join("rows.mark", "").alias("marks"),
        final.alias("last"), (final & (F.col("rows")[0]["place"] == F.col("lo"))).alias("only"))


@F.pandas_udf(ArrayType(IntegerType()))
def costs_at_start(marks: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([list(backward(m, tuple(map(int, a)))[0]) for m, a in zip(marks, after)])


@F.pandas_udf(ArrayType(IntegerType()))
def states_behind(marks: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([[traced(m, tuple(map(int, a)), state)[1] for state in range(4)] for m, a in zip(marks, after)])


@F.pandas_udf(ArrayType(StringType()))
def edits_from(marks: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    """Edits up to each turn; those that end the conversation follow its last turn."""
    out = []
    for m, a, s, final in zip(marks, after, state, last):
        edits, end = traced(m, tuple(map(int, a)), int(s))
        if final:
            edits[-1] += {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[end]
        out.append(edits)
    return pd.Series(out)


def vector(costs: tuple[int, ...]) -> F.Column:
    return F.array(*map(F.lit, costs))


def settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``after``, the costs behind each, and ``state``, in which the cheapest edits enter it.

    All chunks start at once from a guess of the costs behind them. Then each takes over what the next chunk
    found at its start, and runs again unless that differs only by a constant from what it used. A guess stops
    mattering within a few turns, so this soon ends. States are then handed on forwards in the same way.
    """
    order = Window.partitionBy("conv_id").orderBy("start")
    guess = F.when(F.col("last"), vector(AT_END)).otherwise(vector((0, 0, 0, 0)))
    now = cut_lineage(chunks.withColumn("after", guess).withColumn("before", costs_at_start("marks", "after")))
    new, changed = F.col("new"), F.col("new") != F.col("after")
    while True:
        heard = now.withColumn("new", F.coalesce(F.lead("before").over(order), F.col("after")))
        if heard.where(changed).isEmpty():
            break
        found = heard.withColumn("found", costs_at_start(F.when(changed, F.col("marks")).otherwise(""), new))
        now = cut_lineage(found.select(*chunks.columns, new.alias("after"),
                                       F.when(changed, F.col("found")).otherwise(F.col("before")).alias("before")))
    now = cut_lineage(now.withColumn("leads", states_behind("marks", "after")).withColumn("state", F.lit(START)))
    while True:
        heard = now.withColumn("new", F.coalesce(F.lag(F.get("leads", "state")).over(order), F.lit(START)))
        if heard.where(new != F.col("state")).isEmpty():
            return now.select(*chunks.columns, "after", "state")
        now = cut_lineage(heard.drop("state").withColumnRenamed("new", "state"))


def repaired(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order of ``conv_id``, ``place`` and ``step``.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert). ``turn``, ``was`` (the role) and ``fault`` describe the
    turn it concerns and are null for I; ``role`` and ``text`` are those after the repair, null for D. Afterwards the
    roles are a system turn or none, then user and assistant by turns, ending with the assistant, or nothing
    at all. Turns that are blank or repeat an earlier one are deleted. Of equally cheap repairs the one whose
    letters come first is taken. Nulls in ``role`` and ``text`` count as one space. Other columns are not read.
    """
    ship_package(turns.sparkSession)
    rows = ordered(turns)
    faults = staged(with_faults(rows), "turn-faults")
    chunks = staged(chunks_of(faults), "turn-chunks")
    single = chunks.where("only").withColumn("after", vector(AT_END)).withColumn("state", F.lit(START))
    long = chunks.where(~F.col("only"))
    ready = single if long.isEmpty() else single.unionByName(settled(long))
    edits = ready.select("start", F.posexplode(edits_from("marks", "after", "state", "last")).alias("at", "edits")).select(
        (F.col("start") + F.col("at")).alias("place"), F.posexplode(F.split("edits", "")).alias("step", "letter")).where("letter <> ''")
    inserted, deleted = F.col("letter").isin("u", "a"), F.col("letter") == "D"
    given = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    found = edits.join(faults.drop("conv_id", "role"), "place").join(rows, "place")
    return found.select(
        "conv_id", "place", "step", F.create_map(*[F.lit(x) for pair in AUDIT.items() for x in pair])[F.col("letter")].alias("edit"),
        F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, F.col("role")).alias("was"),
        F.when(~inserted, F.col("fault")).alias("fault"),
        F.when(~deleted, F.coalesce(given[F.col("letter")], "role")).alias("role"),
        F.when(~deleted, F.when(inserted, "").otherwise(F.col("text"))).alias("text"))


FAULTS = ("blank", "duplicate", "truncated")
REPORT = StructType([*[StructField(n, LongType()) for n in ("gaps", *FAULTS, "illegal", "cost")],
                     *[StructField(n, StringType()) for n in ("audit", "repaired_sha256")]])


class Conversation:
    """Figures of one conversation, from its edits one after the other."""

    def __init__(self):
        self.turns, self.first, self.turn, self.initial = 0, None, None, None
        self.found, self.illegal, self.cost, self.audit = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit, turn, was, fault, role, text):
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "I": INSERT, "D": DELETE}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if self.initial is not None and self.initial + was[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = was[:1]
            if fault:
                self.found[fault] += 1
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def report(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.found.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def reported(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``: turn numbers that are missing (``gaps``), turns by their first fault,
    neighbours whose roles may not follow each other (``illegal``), the ``cost`` and letters (``audit``) of the
    edits, and the SHA-256 of the repaired conversation as lines ``role:text``.

    A conversation's texts pass through one task in order, as such a hash needs them; none of them is kept.
    """
    ship_package(edits.sparkSession)
    schema = StructType([edits.schema["conv_id"], *REPORT])
    columns = ["edit", "turn", "was", "fault", "role", "text"]

    def run(batches):
        now, open_ = None, None

        def out(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*rows), schema)],
                                              names=schema.names)

        from pyspark.sql.pandas.types import to_arrow_type
        for batch in batches:
            done = []
            for conv, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", *columns)]):
                if open_ is None or conv != now:
                    done += [] if open_ is None else [(now, *open_.report())]
                    now, open_ = conv, Conversation()
                open_.add(*row)
            if done:
                yield out(done)
        if open_:
            yield out([(now, *open_.report())])

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", *columns).mapInArrow(run, schema)
