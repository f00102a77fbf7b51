"""Explanations of default probabilities: they add up, and the features they name matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskloom.plans.explanations import explain
from riskloom.plans.scoring import fitted_classifier, score


def test_contributions_add_up_and_matter(spark, sf001):
    fitted = fitted_classifier(spark, sf001)
    test = fitted.rows.where(F.col("split") == "test")
    got = explain(fitted.model, test, fitted.features).toPandas()
    people = test.count()
    assert len(got) == people * len(fitted.features) and got.baseline.nunique() == 1
    assert np.isfinite(got[["baseline", "contribution", "score"]]).all(axis=None)
    sums = got.groupby("SK_ID_CURR").agg({"baseline": "first", "contribution": "sum", "score": "first"})
    assert (sums.baseline + sums.contribution - sums.score).abs().max() < 1e-9
    scores = {r.SK_ID_CURR: r.TARGET for r in score(fitted.model, test).collect()}
    assert sums.score.to_dict() == scores
    importance = dict(zip(fitted.features, fitted.model.stages[-1].featureImportances.toArray()))
    unused = [f for f, share in importance.items() if share == 0]
    assert unused and (got[got.feature.isin(unused)].contribution == 0).all()

    # Other people's values in the five most raising features lower the score more than in five random ones.
    own = test.toPandas().set_index("SK_ID_CURR").sort_index()
    others = fitted.rows.where(F.col("split") == "train").drop("SK_ID_CURR").toPandas()
    columns = [c for c in own.columns if c not in ("split", "TARGET")]
    by_person = got.pivot(index="SK_ID_CURR", columns="feature", values="contribution").sort_index()[fitted.features].to_numpy()
    rng = np.random.default_rng(5)
    donors = others[columns].to_numpy(dtype=float)[rng.integers(len(others), size=len(own))]
    schema = ", ".join(["SK_ID_CURR long", *[f"`{c}` double" for c in columns]])

    def mean_score(chosen: np.ndarray) -> float:
        values = own[columns].to_numpy(dtype=float)
        np.put_along_axis(values, chosen, np.take_along_axis(donors, chosen, 1), 1)
        rows = [(int(i), *[None if np.isnan(v) else float(v) for v in row]) for i, row in zip(own.index, values)]
        return score(fitted.model, spark.createDataFrame(rows, schema)).agg(F.avg("TARGET")).first()[0]
    top = np.argsort(-by_person, axis=1)[:, :5]
    random = np.argsort(rng.random(by_person.shape), axis=1)[:, :5]
    assert mean_score(top) < mean_score(random)
