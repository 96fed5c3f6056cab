"""Helpers shared by the corpus operators: words, safe column names, staged tables, row samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that a lambda refers to may be copied into it by the optimizer and then runs once
    per array element. Binding it as a lambda variable rules that out.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_names(df: DataFrame, *bases: str) -> list[str]:
    """Names like ``bases`` that no column of ``df`` has, whatever its case."""
    taken, out = {c.lower() for c in df.columns}, []
    for base in bases:
        name = base
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def staged(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder, with ``options`` of Parquet, and read back.

    Later passes read the files instead of repeating the work, also after an executor is lost.
    """
    path = work_dir(df.sparkSession, label)
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Lists with up to so many values in all are sent to every task; that is about 100 MB.
SENT_VALUES = 16_000_000


def with_lists(docs: DataFrame, lists: DataFrame, how: str, *arrays: str) -> DataFrame:
    """``docs`` joined to one row per ``doc_id`` that holds ``arrays``.

    While the lists are short they travel to the texts; beyond ``SENT_VALUES`` both are shuffled.
    """
    size = sum((F.coalesce(F.size(a), F.lit(0)) for a in arrays), F.lit(2))
    values = lists.agg(F.sum(size.cast("long"))).first()[0] or 0
    return docs.join(F.broadcast(lists) if values <= SENT_VALUES else lists, "doc_id", how)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def class_sample(rows: DataFrame, label: str, key: Sequence[str], per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, the same ones on every run.

    A row is taken when the hash of its key lies under its class's share, so this needs one count
    per class and neither a sort nor a shuffle of the rows. ``label`` must not be null. Rows with
    the same key are taken together; twice the wanted number is the most that is returned.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    place = F.xxhash64(F.lit("sample"), *key) / F.lit(2.0 ** 64) + F.lit(0.5)
    return rows.where(place < share).limit(2 * per_class * max(len(counts), 1))
