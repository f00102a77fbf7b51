"""How much each feature raised or lowered an applicant's default probability.

The classifier adds up the values of its trees. On the way down a tree, every
split leads from the average value of a node to that of one of its children;
this step counts for the feature that is split on. The steps of all trees add
up to the applicant's distance from the average. The probability bends along
that distance, so each step is scaled by the average slope between the two
ends: the contributions then add up to the probability itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.scoring import CUST, fitted_classifier

#: Distance from the average below which the slope there is used.
_NEAR = 1e-9


def _steps(node, weight: float, inputs: list[str], path: str = "true") -> Iterator[tuple[int, str]]:
    """Per split at or below ``node``: the number of its feature and the step taken there, as SQL."""
    if node.getClass().getSimpleName() != "InternalNode":
        return
    feature, left, right = node.split().featureIndex(), node.leftChild(), node.rightChild()
    down = f"`{inputs[feature]}` <= {node.split().threshold()!r}D"
    low, high = (weight * (child.prediction() - node.prediction()) for child in (left, right))
    yield feature, f"CASE WHEN NOT ({path}) THEN 0D WHEN {down} THEN {low!r}D ELSE {high!r}D END"
    yield from _steps(left, weight, inputs, f"{path} AND {down}")
    yield from _steps(right, weight, inputs, f"{path} AND NOT {down}")


def _probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-2 * margin))


def explain(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """``SK_ID_CURR, feature, baseline, contribution, score`` for every row and feature.

    ``features`` names the columns on which ``model`` was fitted, in their
    order. The trees become plain expressions: one pass over ``rows``, no shuffle.
    """
    inputs, trees = model.stages[0].getOutputCols(), model.stages[-1]
    steps, average = defaultdict(list), 0.0
    for tree, weight in zip(trees.trees, trees.treeWeights):
        root = tree._call_java("rootNode")
        average += weight * root.prediction()
        for feature, step in _steps(root, weight, inputs):
            steps[feature].append(step)
    used = sorted(steps)
    moved = model.transform(rows).select(CUST, vector_to_array("probability")[1].alias("score"),
                                         *[F.expr(" + ".join(steps[k])).alias(f"_{k}") for k in used])
    distance = sum((F.col(f"_{k}") for k in used), F.lit(0.0))
    baseline = _probability(F.lit(average))
    slope = F.when(F.abs("_distance") > _NEAR, (F.col("score") - baseline) / F.col("_distance")) \
             .otherwise(2 * baseline * (1 - baseline))
    moved = moved.withColumn("_distance", distance).withColumn("_slope", slope)
    each = F.array(*[F.struct(F.lit(name).alias("feature"), (F.col(f"_{k}") * F.col("_slope") if k in steps else F.lit(0.0))
                              .alias("contribution")) for k, name in enumerate(features)])
    return moved.select(CUST, "score", F.explode(each).alias("_e")) \
                .select(CUST, "_e.feature", baseline.alias("baseline"), "_e.contribution", "score")


def score_explanations(spark: SparkSession, base: str) -> DataFrame:
    """What every kept feature adds to each test applicant's default probability."""
    fitted = fitted_classifier(spark, base)
    return explain(fitted.model, fitted.rows.where(F.col("split") == "test"), fitted.features)
