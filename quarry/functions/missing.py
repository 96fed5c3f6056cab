"""Missing values: null, and NaN for floating-point columns, are both missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_float(df, name) else c.isNull()


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; in Spark NaN sorts above every number, so statistics must not see it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null when it is floating point."""
    return nan_to_null(name) if is_float(df, name) else F.col(name)
