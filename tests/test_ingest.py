"""Cleaning jobs, applicant joins and the feature matrix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.plans import applicants, ingest, profiles, reference_sql
from tests.oracle import assert_same_rows, duckdb_result

JOBS = {
    "installment_dedup": ingest.installment_dedup,
    "orphan_balance_rows": ingest.orphan_balance_rows,
    "pos_cash_balance_upsert": ingest.pos_cash_balance_upsert,
    "history_ingest": ingest.history_ingest,
    "applicant_history_counts": applicants.applicant_history_counts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), duckdb_result(reference_sql(name), base))


def test_upsert_rerun_leaves_same_table(spark, sf001, tmp_path):
    table = str(tmp_path / "pos")
    first = ingest.pos_cash_balance_upsert(spark, sf001, table_base=table)
    second = ingest.pos_cash_balance_upsert(spark, sf001, table_base=table)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0


def test_balance_features_match_profiles(spark, sf001):
    got = applicants.applicant_balance_features(spark, sf001)
    assert got.count() == got.select("SK_ID_CURR").distinct().count()
    pos = profiles.pos_cash_profile(spark, sf001)
    joined = got.join(pos, "SK_ID_CURR").where(
        ~F.col("pos_NUNIQUE_STATUS").eqNullSafe(F.col("NUNIQUE_STATUS")))
    assert joined.count() == 0


def test_bureau_features_null_without_loans(spark, sf001):
    got = applicants.applicant_bureau_features(spark, sf001)
    loans = spark.read.parquet(f"{sf001}/bureau.parquet").select("SK_ID_CURR").distinct()
    without = got.join(loans, "SK_ID_CURR", "left_anti")
    assert without.where(F.col("BUREAU_LOAN_COUNT").isNotNull()).count() == 0
    assert got.join(loans, "SK_ID_CURR").where(F.col("BUREAU_LOAN_COUNT").isNull()).count() == 0
