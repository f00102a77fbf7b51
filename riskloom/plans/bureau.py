"""Bureau loan features: per-loan flags and gaps, per-applicant rollups.

Loans are the distinct rows of ``bureau``. Per-applicant features are one
hash aggregate keyed by applicant, so Spark combines map-side and a busy
applicant never concentrates raw rows in one task. Gaps between successive
dates go through :mod:`riskloom.operators.history`, which works on distinct
``(applicant, date)`` values instead of an applicant-wide window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import future_flag, named, open_flag, ratio, zero_fill
from riskloom.operators.dedup import dealt, distinct_table_rows
from riskloom.operators.history import distinct_value_gaps, group_rank, ordered_gaps
from riskloom.sources.sinks import stored
from riskloom.sources.tables import read_table

CUST, LOAN = "SK_ID_CURR", "SK_ID_BUREAU"
BALANCE_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
BALANCE_SUMMARY_COLUMNS = ([f"STATUS_{s}" for s in BALANCE_STATUSES]
                           + ["MONTHS_COUNT", "MONTHS_MIN", "MONTHS_MAX"])
ZERO_FILLED = ("CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
               "AMT_CREDIT_SUM_OVERDUE")
APPLICANT_LOAN_FEATURES = ("BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "AVERAGE_LOAN_TYPE",
                           "ACTIVE_LOANS_PERCENTAGE_TEST", "CREDIT_ENDDATE_PERCENTAGE",
                           "DEBT_CREDIT_RATIO", "OVERDUE_DEBT_RATIO", "AVG_CREDITDAYS_PROLONGED")


def bureau_loans(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    """The distinct loans of ``bureau``."""
    return distinct_table_rows(read_table(spark, base, "bureau", missing_tokens=missing_tokens), "bureau")


def stored_loans(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    """The distinct loans, found once and written for plans that read them several times."""
    raw = read_table(spark, base, "bureau", missing_tokens=missing_tokens)
    return stored(distinct_table_rows(raw, "bureau", raw.columns))


def loan_months(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    """The distinct months of ``bureau_balance`` with their status."""
    raw = read_table(spark, base, "bureau_balance", missing_tokens=missing_tokens)
    return distinct_table_rows(dealt(raw, LOAN), "bureau_balance", ["STATUS"])


def applicant_loan_rollup(loans: DataFrame) -> DataFrame:
    """Every per-applicant bureau feature in one aggregate over the loans."""
    debt = F.sum(zero_fill("AMT_CREDIT_SUM_DEBT"))
    credit = F.sum(zero_fill("AMT_CREDIT_SUM"))
    overdue = F.sum(zero_fill("AMT_CREDIT_SUM_OVERDUE"))
    n = F.count(F.lit(1))
    types = F.count_distinct("CREDIT_TYPE")
    return loans.groupBy(CUST).agg(
        n.alias("BUREAU_LOAN_COUNT"),
        types.alias("BUREAU_LOAN_TYPES"),
        ratio(n, types).alias("AVERAGE_LOAN_TYPE"),
        F.avg(open_flag("CREDIT_ACTIVE")).alias("ACTIVE_LOANS_PERCENTAGE_TEST"),
        F.avg(future_flag("DAYS_CREDIT_ENDDATE")).alias("CREDIT_ENDDATE_PERCENTAGE"),
        # Gaps between successive openings sum to the span of opening days.
        ((F.max("DAYS_CREDIT") - F.min("DAYS_CREDIT")) / n).alias("AVG_DAYS_DIFF"),
        ratio(debt, credit).alias("DEBT_CREDIT_RATIO"),
        ratio(overdue, debt).alias("OVERDUE_DEBT_RATIO"),
        F.avg(zero_fill("CNT_CREDIT_PROLONG")).cast("double").alias("AVG_CREDITDAYS_PROLONGED"),
        credit.alias("TOTAL_CUSTOMER_CREDIT"),
        debt.alias("TOTAL_CUSTOMER_DEBT"),
        overdue.alias("TOTAL_CUSTOMER_OVERDUE"),
    )


def future_gap_means(loans: DataFrame) -> DataFrame:
    """``AVG_ENDDATE_FUTURE`` per applicant with at least one future loan.

    Only the first loan of each distinct end date carries a gap, so the sum
    of the per-value gaps over the number of future loans is the mean.
    """
    future = loans.where(F.col("DAYS_CREDIT_ENDDATE") > 0)
    gaps = distinct_value_gaps(future, CUST, "DAYS_CREDIT_ENDDATE", LOAN, descending=False)
    return gaps.groupBy(CUST).agg(
        (F.sum("_gap") / F.sum("_n")).alias("AVG_ENDDATE_FUTURE"))


def applicant_bureau_rollup(loans: DataFrame) -> DataFrame:
    """The loan rollup with ``AVG_ENDDATE_FUTURE`` attached (null if no future loan)."""
    return applicant_loan_rollup(loans).join(future_gap_means(loans), CUST, "left")


def with_opening_gaps(loans: DataFrame) -> DataFrame:
    """Add ``DAYS_DIFF``: days to the applicant's next more recent opening."""
    return ordered_gaps(loans, CUST, "DAYS_CREDIT", LOAN, "DAYS_DIFF", descending=True)


def with_future_gaps(loans: DataFrame) -> DataFrame:
    """Add ``DAYS_ENDDATE_DIFF`` for future loans; null for the others."""
    future = loans.where(F.col("DAYS_CREDIT_ENDDATE") > 0)
    gaps = distinct_value_gaps(future, CUST, "DAYS_CREDIT_ENDDATE", LOAN, descending=False)
    joined = loans.join(gaps.drop("_n"), [CUST, "DAYS_CREDIT_ENDDATE"], "left")
    gap = (F.when(F.col(LOAN) == F.col("_first_id"), F.col("_gap"))
            .when(F.col("_first_id").isNotNull(), F.lit(0).cast("long")))
    return joined.withColumn("DAYS_ENDDATE_DIFF", gap).drop("_first_id", "_gap")


def month_summary(months: DataFrame) -> DataFrame:
    """Per loan id of ``months``: months per status, month count, first and last month."""
    return months.groupBy(LOAN).agg(
        *[F.sum(F.when(F.col("STATUS") == s, F.lit(1))).cast("long").alias(f"STATUS_{s}")
          for s in BALANCE_STATUSES],
        F.count(F.lit(1)).alias("MONTHS_COUNT"),
        F.min("MONTHS_BALANCE").alias("MONTHS_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_MAX"))


def balance_summary(loans: DataFrame, months: DataFrame) -> DataFrame:
    """Per distinct bureau loan: months per status, month count, first and last month.

    A status the loan never had is null, not 0; a loan without months has all
    eleven columns null. Months of loans missing from ``loans`` are ignored.
    """
    ids = loans.select(LOAN).distinct()
    return ids.join(month_summary(months), LOAN, "left").select(LOAN, *BALANCE_SUMMARY_COLUMNS)


def loan_enrichment(loans: DataFrame, months: DataFrame, *, with_applicant: bool = True) -> DataFrame:
    """Loans with their status summary, flags, gaps and (optionally) applicant features.

    ``loans`` and ``months`` hold distinct rows. The loans are read several
    times, so hand in a table rather than a plan that finds them anew.
    """
    enriched = with_future_gaps(with_opening_gaps(loans)).join(month_summary(months), LOAN, "left")
    applicant_cols = []
    if with_applicant:
        per_applicant = applicant_loan_rollup(loans).select(CUST, *APPLICANT_LOAN_FEATURES)
        enriched = enriched.join(per_applicant, CUST, "left")
        applicant_cols = list(APPLICANT_LOAN_FEATURES)
    base_cols = [c for c in loans.columns if c != "DAYS_CREDIT_ENDDATE"]
    return enriched.select(
        *[zero_fill(c).alias(c) if c in ZERO_FILLED else named(c) for c in base_cols],
        *BALANCE_SUMMARY_COLUMNS,
        open_flag("CREDIT_ACTIVE").alias("CREDIT_ACTIVE_BINARY"),
        F.col("DAYS_DIFF"), F.col("DAYS_ENDDATE_DIFF"),
        *applicant_cols)


# ---- registered jobs: (spark, folder of tables) -> DataFrame -----------------

def loan_diversity(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: loans, distinct loan types and loans per type."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(
        CUST, "BUREAU_LOAN_COUNT", "BUREAU_LOAN_TYPES", "AVERAGE_LOAN_TYPE")


def active_loan_share(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: the share of loans that are not exactly 'Closed'."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(
        CUST, "ACTIVE_LOANS_PERCENTAGE_TEST")


def future_credit_share(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: the share of loans whose planned end lies in the future."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(
        CUST, "CREDIT_ENDDATE_PERCENTAGE")


def debt_credit_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: total debt over total credit (missing amounts as 0)."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(CUST, "DEBT_CREDIT_RATIO")


def overdue_debt_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: total overdue amount over total debt (missing as 0)."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(CUST, "OVERDUE_DEBT_RATIO")


def avg_prolongations(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: mean number of prolongations (missing as 0)."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(
        CUST, "AVG_CREDITDAYS_PROLONGED")


def customer_debt_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: totals of credit, debt and overdue amounts."""
    return applicant_loan_rollup(bureau_loans(spark, base)).select(
        CUST, "TOTAL_CUSTOMER_CREDIT", "TOTAL_CUSTOMER_DEBT", "TOTAL_CUSTOMER_OVERDUE")


def avg_future_expiry_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant in bureau: mean gap between successive future end dates."""
    loans = bureau_loans(spark, base)
    applicants = loans.select(CUST).distinct()
    return applicants.join(future_gap_means(loans), CUST, "left")


def open_flag_per_loan(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: 0 when exactly 'Closed', else 1."""
    return bureau_loans(spark, base).select(
        LOAN, CUST, open_flag("CREDIT_ACTIVE").alias("CREDIT_ACTIVE_BINARY"))


def future_flag_per_loan(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: 1 when the planned end date is after the application date."""
    return bureau_loans(spark, base).select(
        LOAN, CUST, future_flag("DAYS_CREDIT_ENDDATE").alias("CREDIT_ENDDATE_BINARY"))


def future_loans(spark: SparkSession, base: str) -> DataFrame:
    """Distinct loans whose planned end date is after the application date.

    Copies of a loan are identical, so filtering before de-duplicating keeps
    the same loans while the filter reaches the Parquet scan.
    """
    raw = read_table(spark, base, "bureau").where(F.col("DAYS_CREDIT_ENDDATE") > 0)
    return distinct_table_rows(raw, "bureau")


def credit_opening_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: days to the same applicant's next more recent opening."""
    loans = bureau_loans(spark, base).select(LOAN, CUST, "DAYS_CREDIT")
    return with_opening_gaps(loans).select(LOAN, CUST, "DAYS_DIFF")


def future_expiry_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: gap to the previous future end date; null for non-future loans."""
    loans = bureau_loans(spark, base).select(LOAN, CUST, "DAYS_CREDIT_ENDDATE")
    return with_future_gaps(loans).select(LOAN, CUST, "DAYS_ENDDATE_DIFF")


def loan_recency_rank(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: 1-based rank from most recently opened (ties by loan id)."""
    loans = bureau_loans(spark, base).select(LOAN, CUST, "DAYS_CREDIT")
    ranked = group_rank(loans, CUST, [F.col("DAYS_CREDIT").desc(), F.col(LOAN).asc()],
                        "recency_rank")
    return ranked.select(LOAN, CUST, "DAYS_CREDIT", F.col("recency_rank").cast("int").alias("recency_rank"))


def balance_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per bureau loan: its monthly status summary."""
    return balance_summary(bureau_loans(spark, base), loan_months(spark, base))


def bureau_loan_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Loans with status summary, per-loan flags and gaps and applicant features."""
    return loan_enrichment(stored_loans(spark, base), loan_months(spark, base))
