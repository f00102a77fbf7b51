"""Totals of many columns, and the means that each fold's classifier fills in."""

from __future__ import annotations

import pytest

from riskloom.operators.totals import column_totals
from riskloom.plans import scoring


def test_totals_per_group_and_column(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame(
        [("a", 1.0, None), ("a", 2.5, None), ("a", -inf, nan), ("b", None, 4.0), (None, 7.0, inf)],
        "split string, x double, y double").repartition(3)
    got = {(r["group"], r["place"]): tuple(r)[2:] for r in column_totals(rows, "split", ["x", "y"]).collect()}
    assert got == {("a", 0): (3, 3, 1, 3.5, 1.75), ("a", 1): (3, 0, 0, 0.0, None), ("b", 0): (1, 0, 0, 0.0, None),
                   ("b", 1): (1, 1, 0, 4.0, 4.0), (None, 0): (1, 1, 0, 7.0, 7.0), (None, 1): (1, 1, 1, 0.0, None)}


def test_each_fold_is_filled_with_the_means_of_the_others(spark):
    rows = spark.createDataFrame([(i % 5, float(i), 3.0 if i == 2 else None) for i in range(10)], "fold int, x double, y double")
    x, y = zip(*scoring._means_without(rows, ["x", "y"]))
    assert x == tuple(pytest.approx((45 - k - (k + 5)) / 8) for k in range(5))
    assert y == (3.0, 3.0, None, 3.0, 3.0)


def test_a_column_without_training_values_is_filled_with_zero(spark):
    rows = spark.createDataFrame([(i, float(i % 2), float(i) if i else None, None) for i in range(20)],
                                 "SK_ID_CURR long, TARGET double, x double, y double")
    model = scoring.fit_model(rows, ["x", "y"])
    filled = model.stages[0].transform(rows).where("SK_ID_CURR = 0").first()
    assert (filled["x_i"], filled["y_i"]) == (10.0, 0.0)
    assert scoring.score(model, rows).where("TARGET is null").isEmpty()
