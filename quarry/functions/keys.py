"""Dataset keys.

A dataset key is a path of strings. It is stored either as a JSON array of strings
(``["stg","orders_daily"]``) or, in legacy rows, as delimited text (``stg.orders_daily``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate the parts of a legacy key: anything but an ASCII letter, digit or '_'.
LEGACY_SEPARATOR = "[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_parts(c: str | Column) -> Column:
    """``array<string>`` path of a stored key.

    Text starting with ``[`` is read as a JSON array; when that fails, or for any other text, the
    value is split on every run of separator characters and empty parts are dropped.
    """
    c = _col(c)
    parsed = F.when(c.startswith("["), F.from_json(c, "array<string>"))
    legacy = F.filter(F.split(c, LEGACY_SEPARATOR), lambda p: p != F.lit(""))
    return F.when(c.isNotNull(), F.coalesce(parsed, legacy))


def json_key(c: str | Column) -> Column:
    """The canonical stored form: the parts as compact JSON text."""
    return F.to_json(key_parts(c))


def user_key(c: str | Column) -> Column:
    """The printed form: the parts joined with ``/``."""
    return F.array_join(key_parts(c), "/")


def path_of_json_key(c: str | Column) -> Column:
    """``a/b`` form of a key that is already canonical JSON."""
    return F.array_join(F.from_json(_col(c), "array<string>"), "/")
