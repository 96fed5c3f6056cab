"""Does one part of a table look unlike the rest? A rule over whole columns of the census."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.udf import judge_columns
from quarry.plans.common import census

MEASURES = ["fundamental_qtd", "infantil_qtd", "professores_qtd", "auxiliares_qtd"]


class Drift:
    """The greatest distance between the cumulative shares of one zone's values and of all others' (the two-sample
    Kolmogorov-Smirnov distance), which may be ``limit`` at most. Rows have ``zone`` and ``value``; the sum of rows is
    how often each value occurs in each zone."""

    schema = "zone string, n long, distance double, success boolean"

    def __init__(self, limit: float = 0.2):
        self.limit = limit

    def part(self, rows: pd.DataFrame) -> pd.Series:
        return rows.groupby(["zone", "value"]).size()

    def merge(self, one: pd.Series, other: pd.Series) -> pd.Series:
        return one.add(other, fill_value=0)

    def verdict(self, whole: pd.Series) -> pd.DataFrame:
        counts = whole.unstack("zone", fill_value=0).sort_index()
        n, others = counts.sum(), counts.sum(axis=1)
        out = []
        for zone in counts.columns:
            if 0 < n[zone] < n.sum():
                own, rest = counts[zone].cumsum() / n[zone], (others - counts[zone]).cumsum() / (n.sum() - n[zone])
                distance = float((own - rest).abs().max())
                out.append((zone, int(n[zone]), distance, distance <= self.limit))
        return pd.DataFrame(out, columns=["zone", "n", "distance", "success"])


def census_drift_check(spark: SparkSession, tables_dir: str, limit: float = 0.2) -> DataFrame:
    """For each zone and measure, whether its schools' values are distributed like those of the other zones."""
    schools = census(spark, tables_dir).dropDuplicates(["school_id"]).where("bairro_zona is not null")
    zone = F.lower(F.regexp_replace("bairro_zona", r"(?U)^\s+|\s+$", ""))
    values = schools.select(zone.alias("zone"), *MEASURES).unpivot("zone", MEASURES, "measure", "value").where(
        "value is not null and not isnan(value)")
    return judge_columns(values, Drift(limit), "measure").select("zone", "measure", "n", "distance", "success")


CENSUS_DRIFT_CHECK_SQL = """
WITH s AS (SELECT DISTINCT ON (school_id) * FROM school_census WHERE bairro_zona IS NOT NULL),
v AS (SELECT lower(trim(bairro_zona)) AS zone, measure, value
      FROM (UNPIVOT s ON fundamental_qtd, infantil_qtd, professores_qtd, auxiliares_qtd INTO NAME measure VALUE value)
      WHERE NOT isnan(value)),
z AS (SELECT DISTINCT zone, measure FROM v),
c AS (SELECT z.zone, z.measure, x.value,
             count(*) FILTER (WHERE v.zone = z.zone AND v.value <= x.value) AS own, count(*) FILTER (WHERE v.zone <> z.zone AND v.value <= x.value) AS rest,
             count(*) FILTER (WHERE v.zone = z.zone) AS n, count(*) FILTER (WHERE v.zone <> z.zone) AS m
      FROM z JOIN (SELECT DISTINCT measure, value FROM v) x USING (measure) JOIN v USING (measure) GROUP BY ALL)
SELECT zone, measure, n, max(abs(own / n - rest / m)) AS distance, max(abs(own / n - rest / m)) <= 0.2 AS success
FROM c WHERE m > 0 GROUP BY zone, measure, n
"""
