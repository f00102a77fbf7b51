"""Default-risk scoring: output shape and held-out ranking quality."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import scoring
from tests.conftest import data_root


def test_scores_every_test_applicant(spark, sf001, tmp_path):
    got = scoring.default_risk_scoring(spark, sf001, out_base=str(tmp_path / "scores"))
    assert got.columns == ["SK_ID_CURR", "TARGET"]
    test_ids = spark.read.parquet(f"{sf001}/application_test.parquet").select("SK_ID_CURR")
    assert got.count() == test_ids.count()
    assert got.join(test_ids, "SK_ID_CURR", "left_anti").count() == 0
    bad = got.where(F.col("TARGET").isNull() | (F.col("TARGET") < 0) | (F.col("TARGET") > 1))
    assert bad.count() == 0


def test_out_of_fold_scores(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.1")
    got = scoring.out_of_fold_scoring(spark, base, str(tmp_path))
    train = spark.read.parquet(f"{base}/application_train.parquet").select("SK_ID_CURR", "TARGET")
    assert got.count() == train.count()
    assert got.select("SK_ID_CURR", "TARGET").exceptAll(train).isEmpty()
    assert got.where("fold <> SK_ID_CURR % 5 or score is null or score not between 0 and 1").isEmpty()
    run, = tmp_path.iterdir()
    quality = [r.area_under_roc for r in spark.read.parquet(f"{run}/quality").collect()]
    assert len(quality) == 5 and sum(quality) / 5 >= 0.65, quality
