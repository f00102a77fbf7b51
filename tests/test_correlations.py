"""Correlations of column pairs against numpy, pair by pair."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskloom.plans.correlations import correlated_columns, correlated_matrix_features


def _expected(frame: pd.DataFrame) -> dict:
    out, columns = {}, [(c, frame[c].to_numpy()) for c in frame.columns]
    for i, (a, x) in enumerate(columns):
        for b, y in columns[i + 1:]:
            both = np.array([x, y])[:, np.isfinite(x) & np.isfinite(y)]
            if both.shape[1] > 1 and (np.ptp(both, axis=1) > 1e-9 * np.abs(both).max(axis=1)).all():
                r = np.corrcoef(both)[0, 1]
                if abs(r) >= 0.95:
                    out[a, b] = (both.shape[1], r)
    return out


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, (n, r) in want.items():
        assert got[key][0] == n and abs(got[key][1] - r) < 1e-6, key


def test_odd_columns(spark):
    # Made up: outliers that only some pairs have, values that differ by rounding, and few rows in common.
    rnd = np.random.default_rng(6)
    x = rnd.normal(size=400)
    frame = pd.DataFrame({"a": x, "b": 1e6 * x + 5, "c": -x + rnd.normal(size=400) / 9, "d": x.copy(), "e": 1e8 + x * 1e-3, "f": np.full(400, 0.1),
                          "g": np.nan, "h": np.inf, "i": rnd.normal(size=400), "j": 7 + x * 1e-12})
    frame.loc[0, ["d", "e"]] = 1e13, np.nan
    frame.loc[1:350, "i"] = np.nan
    frame.loc[5, "a"] = np.nan
    frame.loc[6, "c"] = -np.inf
    got = correlated_columns(spark.createDataFrame(frame).repartition(5), list(frame.columns)).collect()
    _same({(frame.columns[r.a], frame.columns[r.b]): (r.n, r.r) for r in got}, _expected(frame))
    assert correlated_columns(spark.createDataFrame(frame).limit(0), ["a", "b"]).collect() == []
