"""Per-applicant star joins: history counts and attached feature groups.

Applicants are the rows of both application tables, tagged with their
split. Every attached table is an aggregate with one row per applicant, so
the left joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.dedup import distinct_rows, distinct_table_rows
from riskloom.operators.reshape import attach
from riskloom.plans import bureau as bureau_plan
from riskloom.plans import profiles
from riskloom.sources.tables import read_applications, read_table

CUST = "SK_ID_CURR"
BUREAU_FEATURES = ("BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "AVERAGE_LOAN_TYPE",
                   "ACTIVE_LOANS_PERCENTAGE_TEST", "CREDIT_ENDDATE_PERCENTAGE", "AVG_DAYS_DIFF",
                   "AVG_ENDDATE_FUTURE", "DEBT_CREDIT_RATIO", "OVERDUE_DEBT_RATIO",
                   "AVG_CREDITDAYS_PROLONGED")


def applicants(spark: SparkSession, base: str) -> DataFrame:
    return read_applications(spark, base).select(CUST, "split")


def _count_by_applicant(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(CUST).agg(F.count(F.lit(1)).alias(name))


def applicant_history_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: distinct rows in each history source, null when none.

    Monthly statuses are counted per loan first (a partial aggregate, so a
    loan with very many months is reduced before any shuffle), then the
    per-loan counts are summed per applicant.
    """
    loans = distinct_table_rows(read_table(spark, base, "bureau"), "bureau")
    months = distinct_table_rows(read_table(spark, base, "bureau_balance"), "bureau_balance")
    per_loan = months.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("n"))
    loan_owner = loans.select("SK_ID_BUREAU", CUST).distinct()
    bureau_months = (per_loan.join(loan_owner, "SK_ID_BUREAU")
                             .groupBy(CUST).agg(F.sum("n").alias("bureau_months")))
    parts = [
        (_count_by_applicant(loans, "bureau_loans"), ""),
        (bureau_months, ""),
        (_count_by_applicant(read_table(spark, base, "previous_application"), "previous_apps"), ""),
        (_count_by_applicant(distinct_table_rows(read_table(spark, base, "pos_cash_balance"), "pos_cash_balance"), "pos_rows"), ""),
        (_count_by_applicant(distinct_table_rows(read_table(spark, base, "credit_card_balance"), "credit_card_balance"), "card_rows"), ""),
        (_count_by_applicant(distinct_rows(read_table(spark, base, "installments_payments")),
                             "payment_rows"), ""),
    ]
    return attach(applicants(spark, base), CUST, parts)


def applicant_bureau_features(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: the per-applicant bureau features, null without loans."""
    rollup = bureau_plan.applicant_bureau_rollup(bureau_plan.bureau_loans(spark, base))
    return attach(applicants(spark, base), CUST, [(rollup.select(CUST, *BUREAU_FEATURES), "")])


def applicant_balance_features(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: point-of-sale, card and payment profiles under prefixes."""
    return attach(applicants(spark, base), CUST, [
        (profiles.pos_cash_profile_of(spark, base), "pos_"),
        (profiles.credit_card_profile_of(spark, base), "card_"),
        (profiles.installment_profile_of(spark, base), "inst_"),
    ])
