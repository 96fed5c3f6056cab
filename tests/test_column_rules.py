"""Rules over whole columns give the same verdict however the rows are spread."""

import pandas as pd
import pytest

from quarry.operators import udf
from quarry.plans.drift import Drift


class Mean:
    """Made-up rule: the mean of a column is at least 2."""

    schema = "mean double, success boolean"

    def part(self, rows):
        return rows["value"].sum(), rows["value"].count()

    def merge(self, one, other):
        return one[0] + other[0], one[1] + other[1]

    def verdict(self, whole):
        mean = whole[0] / whole[1]
        return pd.DataFrame({"mean": [mean], "success": [mean >= 2]})


@pytest.mark.parametrize("tasks,at_once", [(1, 256), (7, 2)])
def test_mean_over_many_tasks(spark, monkeypatch, tasks, at_once):
    monkeypatch.setattr(udf, "MERGED_AT_ONCE", at_once)
    rows = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 1.0), ("b", 2.0), (None, 5.0)] * 9, "kind string, value double")
    got = {r["kind"]: (r["mean"], r["success"]) for r in udf.judge_columns(rows.repartition(tasks), Mean(), "kind").collect()}
    assert got == {"a": (2.5, True), "b": (1.5, False), None: (5.0, True)}


def test_drift_of_one_zone():
    rule = Drift()
    rows = pd.DataFrame({"zone": ["x"] * 4 + ["y"] * 4 + ["z"], "value": [1.0, 1, 2, 3, 7, 8, 9, 9, 2]})
    parts = [rule.part(rows[i::3]) for i in range(3)]
    found = rule.verdict(rule.merge(rule.merge(*parts[:2]), parts[2])).set_index("zone")
    assert found["distance"].to_dict() == pytest.approx({"x": 0.8, "y": 1.0, "z": 0.625}) and found["n"].to_dict() == {"x": 4, "y": 4, "z": 1}
    assert rule.verdict(rule.part(rows[:4])).empty
