"""Default-risk scoring: a classifier trained on the feature matrix.

The model is an MLlib pipeline fitted on training applicants only: missing
and infinite feature values are replaced by the training mean and a
gradient-boosted tree ensemble gives the probability of payment
difficulties. The matrix has one row per applicant, so it is far smaller
than the history tables; each boosting round is a distributed pass that
builds per-partition split histograms. Scoring is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import safe_names
from riskloom.operators.totals import column_totals
from riskloom.plans.matrix import Candidates, candidate_matrix, kept_features
from riskloom.session import output_dir
from riskloom.sources.sinks import mark_done, new_version, write_parquet_version

CUST, LABEL = "SK_ID_CURR", "TARGET"
# Boosting settings: shallow trees, a modest step and row subsampling keep
# the ensemble from fitting noise in the few positive labels.
TREES = 60
TREE_DEPTH = 3
STEP_SIZE = 0.1
SUBSAMPLING = 0.8
SEED = 7
FOLDS = 5


def _finite(column: str) -> F.Column:
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def model_input(c: Candidates, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Key, label, split and one finite-or-null double column per feature."""
    cols = [c.column(f) for f in features]
    return c.wide.select(CUST, "split", F.col(LABEL).cast("double").alias(LABEL),
                         *[_finite(x).alias(x) for x in cols]), cols


def fit_model(train: DataFrame, columns: list[str], means: list[float | None] | None = None) -> PipelineModel:
    """Impute, assemble and fit the classifier on ``train``.

    ``means`` are those of the columns over ``train``, measured here if not
    given. A feature with no training value at all is imputed as 0.
    """
    if means is None:
        means = [r["mean"] for r in column_totals(train.withColumn("_all", F.lit(0)), "_all", columns).orderBy("place").collect()]
    # An imputer learns means, and the mean of a single row is the row itself.
    row = train.sparkSession.createDataFrame([tuple(m or 0.0 for m in means)], ", ".join(f"{x} double" for x in columns))
    filled = [f"{x}_i" for x in columns]
    imputer = Imputer(inputCols=columns, outputCols=filled, strategy="mean").fit(row)
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    trees = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=TREES, maxDepth=TREE_DEPTH,
                          stepSize=STEP_SIZE, subsamplingRate=SUBSAMPLING, seed=SEED)
    # The classifier reads its input several times before it keeps a compact form of it.
    vectors = assembler.transform(imputer.transform(train)).select("features", LABEL).persist(StorageLevel.DISK_ONLY)
    try:
        return PipelineModel([imputer, assembler, trees.fit(vectors)])
    finally:
        vectors.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``SK_ID_CURR, TARGET`` with TARGET the predicted probability of default."""
    scored = model.transform(rows)
    return scored.select(CUST, vector_to_array("probability")[1].alias(LABEL))


@dataclass(frozen=True)
class Fitted:
    """The default classifier with its input rows and the names of its features, in order."""
    model: PipelineModel
    rows: DataFrame
    features: list[str]
    all_features: list[str]


def fitted_classifier(spark: SparkSession, base: str) -> Fitted:
    """The classifier fitted on all training applicants."""
    c = candidate_matrix(spark, base)
    features = kept_features(c)
    rows, columns = model_input(c, features)
    return Fitted(fit_model(rows.where(F.col("split") == "train"), columns), rows, features, c.features)


def default_risk_scoring(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Train on the training applicants and score every test applicant; write the scores."""
    fitted = fitted_classifier(spark, base)
    scores = score(fitted.model, fitted.rows.where(F.col("split") == "test"))
    out = write_parquet_version(scores, out_base or output_dir(spark, base, "scores"))
    return spark.read.parquet(out)


def scoring_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Each kept feature's share of influence on the fitted default classifier.

    The share is the gain in purity from splits on the feature, over all trees;
    a feature that no tree splits on has 0.
    """
    fitted = fitted_classifier(spark, base)
    names = safe_names(fitted.all_features)
    shares = fitted.model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, names[f], share) for f, share in zip(fitted.features, shares)],
                                 "feature string, column_name string, importance double")


def _fold_quality(scores: DataFrame, fold: int) -> float | None:
    """Area under the ROC curve in one fold; None where it has one label only."""
    own = scores.where(F.col("fold") == fold)
    if own.select(LABEL).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL).evaluate(
        own.select("score", F.col(LABEL).cast("double").alias(LABEL)))


def _means_without(rows: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Per fold, the mean of each column over all other folds, from one pass over ``rows``."""
    counts, sums = np.zeros((2, FOLDS, len(columns)))
    for r in column_totals(rows, "fold", columns).collect():
        counts[r["group"], r["place"]] = r["present"] - r["infinite"]
        sums[r["group"], r["place"]] = r["total"]
    others = [(np.delete(sums, fold, axis=0).sum(axis=0), np.delete(counts, fold, axis=0).sum(axis=0)) for fold in range(FOLDS)]
    return [[t / n if n else None for t, n in zip(total.tolist(), count.tolist())] for total, count in others]


def out_of_fold_scoring(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """A default probability for every training applicant from a classifier that never saw it.

    Applicants are dealt into ``FOLDS`` folds by id; each fold is scored by a
    classifier fitted on the others, all of them at the same time. Writes the
    ``scores`` and the area under the ROC curve of each fold (``quality``).
    """
    c = candidate_matrix(spark, base)
    rows, columns = model_input(c, kept_features(c))
    rows = rows.where(F.col("split") == "train").withColumn("fold", F.pmod(CUST, F.lit(FOLDS)).cast("int"))
    means = _means_without(rows, columns)

    def scored(fold: int) -> DataFrame:
        model = fit_model(rows.where(F.col("fold") != fold), columns, means[fold])
        return score(model, rows.where(F.col("fold") == fold))
    with ThreadPool(FOLDS) as pool:
        parts = pool.map(scored, range(FOLDS))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    out = new_version(out_base or output_dir(spark, base, "out_of_fold_scores"))
    rows.select(CUST, "fold", F.col(LABEL).cast("int").alias(LABEL)) \
        .join(scores.select(CUST, F.col(LABEL).alias("score")), CUST).write.parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    quality = [(fold, _fold_quality(written, fold)) for fold in range(FOLDS)]
    spark.createDataFrame(quality, "fold int, area_under_roc double").coalesce(1).write.parquet(f"{out}/quality")
    mark_done(spark, out)
    return written
