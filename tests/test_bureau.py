"""Bureau loan features against their DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.plans import bureau, reference_sql
from tests.oracle import assert_same_rows, duckdb_result

JOBS = {
    "loan_diversity": bureau.loan_diversity,
    "active_loan_share": bureau.active_loan_share,
    "future_credit_share": bureau.future_credit_share,
    "debt_credit_ratio": bureau.debt_credit_ratio,
    "overdue_debt_ratio": bureau.overdue_debt_ratio,
    "avg_prolongations": bureau.avg_prolongations,
    "customer_debt_totals": bureau.customer_debt_totals,
    "open_flag": bureau.open_flag_per_loan,
    "future_flag": bureau.future_flag_per_loan,
    "future_loans": bureau.future_loans,
    "credit_opening_gaps": bureau.credit_opening_gaps,
    "future_expiry_gaps": bureau.future_expiry_gaps,
    "avg_future_expiry_gap": bureau.avg_future_expiry_gap,
    "loan_recency_rank": bureau.loan_recency_rank,
    "balance_history_summary": bureau.balance_history_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), duckdb_result(reference_sql(name), base))


def _loans(spark):
    # Hand-made loans: three applicants with ties, zero totals and missing values.
    rows = [
        (1, 11, "Closed", "Card", -100, -10.0, 1000.0, 0.0, 0.0, 0),
        (1, 12, "Active", "Card", -40, 200.0, 2000.0, 500.0, 50.0, 1),
        (1, 13, None, "Car", -400, 500.0, 1000.0, None, None, None),
        (2, 21, "Active", "Card", -5, 0.0, 0.0, 300.0, 0.0, 0),
        (3, 31, "Closed", None, -7, None, None, None, None, 2),
        (3, 32, "Closed", None, -7, -1.0, 0.0, 0.0, 0.0, 0),
    ]
    schema = ("SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_TYPE string, "
              "DAYS_CREDIT long, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double, "
              "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_OVERDUE double, CNT_CREDIT_PROLONG long")
    return spark.createDataFrame(rows, schema)


def test_hand_computed_loan_features(spark):
    loans = _loans(spark)
    got = {r["SK_ID_CURR"]: r for r in bureau.applicant_bureau_rollup(loans).collect()}
    assert (got[1]["BUREAU_LOAN_COUNT"], got[1]["BUREAU_LOAN_TYPES"]) == (3, 2)
    assert got[1]["AVERAGE_LOAN_TYPE"] == 1.5
    assert got[3]["AVERAGE_LOAN_TYPE"] == float("inf")
    assert got[1]["ACTIVE_LOANS_PERCENTAGE_TEST"] == pytest.approx(2 / 3)
    assert got[3]["ACTIVE_LOANS_PERCENTAGE_TEST"] == 0
    assert got[1]["AVG_DAYS_DIFF"] == 120 and got[3]["AVG_DAYS_DIFF"] == 0
    assert got[1]["CREDIT_ENDDATE_PERCENTAGE"] == pytest.approx(2 / 3)
    assert got[2]["CREDIT_ENDDATE_PERCENTAGE"] == 0
    assert got[1]["AVG_ENDDATE_FUTURE"] == 150
    assert got[2]["AVG_ENDDATE_FUTURE"] is None
    assert got[1]["DEBT_CREDIT_RATIO"] == 0.125
    assert got[2]["DEBT_CREDIT_RATIO"] == float("inf")
    assert got[3]["DEBT_CREDIT_RATIO"] is None
    assert got[1]["OVERDUE_DEBT_RATIO"] == pytest.approx(0.1)
    assert got[2]["OVERDUE_DEBT_RATIO"] == 0
    assert got[3]["OVERDUE_DEBT_RATIO"] is None
    assert got[1]["AVG_CREDITDAYS_PROLONGED"] == pytest.approx(1 / 3)
    assert got[3]["AVG_CREDITDAYS_PROLONGED"] == 1


def test_hand_computed_gaps(spark):
    loans = _loans(spark)
    gaps = {r["SK_ID_BUREAU"]: r for r in
            bureau.with_future_gaps(bureau.with_opening_gaps(loans)).collect()}
    assert {k: v["DAYS_DIFF"] for k, v in gaps.items()} == {11: 60, 12: 0, 13: 300, 21: 0,
                                                            31: 0, 32: 0}
    assert {k: v["DAYS_ENDDATE_DIFF"] for k, v in gaps.items()} == {
        11: None, 12: 0, 13: 300, 21: None, 31: None, 32: None}


def test_gaps_do_not_depend_on_partitioning(spark, sf001):
    loans = bureau.bureau_loans(spark, sf001)
    a = bureau.with_opening_gaps(loans).select("SK_ID_BUREAU", "DAYS_DIFF")
    b = bureau.with_opening_gaps(loans.repartition(3, "SK_ID_BUREAU")).select(
        "SK_ID_BUREAU", "DAYS_DIFF")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    spans = loans.groupBy("SK_ID_CURR").agg((F.max("DAYS_CREDIT") - F.min("DAYS_CREDIT")).alias("s"))
    sums = bureau.with_opening_gaps(loans).groupBy("SK_ID_CURR").agg(F.sum("DAYS_DIFF").alias("s"))
    assert spans.exceptAll(sums).count() == 0
