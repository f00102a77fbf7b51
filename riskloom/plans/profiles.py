"""Per-applicant history profiles: means, level shares, status codes, payments.

Each profile is one hash aggregate keyed by applicant, so partial
aggregation runs map-side and a busy applicant never gathers its raw rows in
one task. Level lists are fitted first (a distinct over the unpivoted text
columns); only those lists reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import named, ratio, status_text
from riskloom.operators.dedup import dealt, distinct_rows, distinct_table_rows
from riskloom.operators.encode import apply_codes, fit_codes, fit_levels, one_hot_features
from riskloom.operators.reshape import to_long
from riskloom.plans import bureau as bureau_plan
from riskloom.sources.tables import numeric_columns, read_table, string_columns

CUST, PREV = "SK_ID_CURR", "SK_ID_PREV"


class Profile:
    """A per-applicant profile: a wide aggregate plus its public feature names.

    ``wide`` has the key and one column ``_f<i>`` per feature, so level
    names never have to be valid column names; ``features[i]`` is the name of
    ``_f<i>``.
    """

    def __init__(self, wide: DataFrame, features: list[str], key: str = CUST):
        self.wide, self.features, self.key = wide, features, key

    def long(self, value_type: str = "double") -> DataFrame:
        return to_long(self.wide, [self.key],
                       [(f, F.col(f"_f{i}")) for i, f in enumerate(self.features)], value_type)


def mean_share_profile(rows: DataFrame, numeric: list[str], levels: dict[str, list[str]],
                       count_name: str, extra: list[tuple[str, Column]] = ()) -> Profile:
    """Means of ``numeric``, the share of every level and the row count.

    A mean skips nulls (null when there are none); a share counts null
    values in the denominator only, so a level never seen gives 0. Shares have
    one row count in common: with a mean per level, each would keep its own, and
    the partial results of a wide profile would take twice the room.
    """
    aggs: list[tuple[str, Column]] = [(c, F.avg(named(c).cast("double"))) for c in numeric]
    aggs += list(extra)
    n = F.count(F.lit(1))
    aggs += [(name, F.count_if(indicator == 1) / n) for name, indicator in one_hot_features(levels)]
    aggs.append((count_name, n.cast("double")))
    wide = rows.groupBy(CUST).agg(*[a.alias(f"_f{i}") for i, (_, a) in enumerate(aggs)])
    return Profile(wide, [name for name, _ in aggs])


# ---- profile builders (reused by the feature matrix) -------------------------

def previous_application_rows(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    return read_table(spark, base, "previous_application", missing_tokens=missing_tokens)


def previous_profile(prev: DataFrame) -> Profile:
    numeric = numeric_columns(prev.schema, exclude=(PREV, CUST))
    levels = fit_levels(prev, string_columns(prev.schema))
    return mean_share_profile(prev, numeric, levels, "nb_app")


def bureau_raw_profile_of(loans: DataFrame) -> Profile:
    numeric = numeric_columns(loans.schema, exclude=("SK_ID_BUREAU", CUST))
    levels = fit_levels(loans, string_columns(loans.schema))
    return mean_share_profile(loans, numeric, levels, "buro_count")


def bureau_profile_of(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> Profile:
    """Means and level shares over the enriched loans, plus the loan count.

    The per-applicant features are constant over an applicant's loans, so
    their mean is the value itself: they are joined to the aggregate instead
    of being copied onto every loan first.
    """
    loans = bureau_plan.stored_loans(spark, base, missing_tokens=missing_tokens)
    months = bureau_plan.loan_months(spark, base, missing_tokens=missing_tokens)
    enriched = bureau_plan.loan_enrichment(loans, months, with_applicant=False)
    numeric = numeric_columns(enriched.schema, exclude=("SK_ID_BUREAU", CUST))
    levels = fit_levels(loans, string_columns(loans.schema))
    loan_level = mean_share_profile(enriched, numeric, levels, "buro_count")
    per_applicant = bureau_plan.applicant_loan_rollup(loans).select(
        CUST, *bureau_plan.APPLICANT_LOAN_FEATURES)
    n_loan = len(numeric)
    names = list(loan_level.features)
    names[n_loan:n_loan] = list(bureau_plan.APPLICANT_LOAN_FEATURES)
    shift = len(bureau_plan.APPLICANT_LOAN_FEATURES)
    wide = loan_level.wide.join(per_applicant, CUST, "left")
    cols = [F.col(f"_f{i}").alias(f"_f{i}") for i in range(n_loan)]
    cols += [F.col(c).cast("double").alias(f"_f{n_loan + j}")
             for j, c in enumerate(bureau_plan.APPLICANT_LOAN_FEATURES)]
    cols += [F.col(f"_f{i}").alias(f"_f{i + shift}") for i in range(n_loan, len(loan_level.features))]
    return Profile(wide.select(CUST, *cols), names)


def status_profile(rows: DataFrame, table_codes: dict[str, int], numeric: list[str]) -> DataFrame:
    """Means of ``numeric`` with the distinct-status count and highest code.

    Each status text has a code of its own, so counting codes counts texts.
    Codes are numbers, which Spark aggregates by hash; texts would be sorted.
    """
    rows = rows.withColumn("_code", apply_codes("NAME_CONTRACT_STATUS", table_codes))
    return rows.groupBy(CUST).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric],
        F.count_distinct("_code").alias("NUNIQUE_STATUS"),
        F.max("_code").cast("long").alias("NUNIQUE_STATUS2"))


def pos_cash_profile_of(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    raw = read_table(spark, base, "pos_cash_balance", missing_tokens=missing_tokens)
    codes = fit_codes(raw, "NAME_CONTRACT_STATUS")
    numeric = numeric_columns(raw.schema, exclude=(PREV, CUST))
    rows = distinct_table_rows(dealt(raw, PREV), "pos_cash_balance", [CUST, *numeric, "NAME_CONTRACT_STATUS"])
    return status_profile(rows, codes, numeric)


def credit_card_profile_of(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    # The table promises no repeated rows, so its rows are already distinct.
    raw = read_table(spark, base, "credit_card_balance", missing_tokens=missing_tokens)
    codes = fit_codes(raw, "NAME_CONTRACT_STATUS")
    numeric = numeric_columns(raw.schema, exclude=(PREV, CUST))
    return status_profile(dealt(raw, PREV), codes, numeric)


def payment_profile(rows: DataFrame) -> DataFrame:
    """Mean, maximum and minimum of every payment column per applicant."""
    aggs = []
    for c in numeric_columns(rows.schema, exclude=(PREV, CUST)):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_MEAN"),
                 F.max(c).alias(f"{c}_MAX"), F.min(c).alias(f"{c}_MIN")]
    return rows.groupBy(CUST).agg(*aggs)


def installment_profile_of(spark: SparkSession, base: str, *, missing_tokens: bool = False) -> DataFrame:
    payments = read_table(spark, base, "installments_payments", missing_tokens=missing_tokens)
    return payment_profile(distinct_rows(dealt(payments, PREV)))


# ---- registered jobs ----------------------------------------------------------

def previous_application_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: means, level shares and count of earlier applications."""
    return previous_profile(previous_application_rows(spark, base)).long()


def bureau_raw_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: means and level shares over the raw distinct bureau loans."""
    return bureau_raw_profile_of(bureau_plan.bureau_loans(spark, base)).long()


def bureau_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: means and level shares over the enriched bureau loans."""
    return bureau_profile_of(spark, base).long()


def pos_cash_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: point-of-sale means, distinct statuses and highest status code."""
    return pos_cash_profile_of(spark, base)


def credit_card_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: card balance means, distinct statuses and highest status code."""
    return credit_card_profile_of(spark, base)


def installment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: mean, maximum and minimum of every payment column."""
    return installment_profile_of(spark, base)


def instalments_of(payments: DataFrame) -> DataFrame:
    """The instalments that distinct ``payments`` pay, part payments taken together.

    Adds ``_settled``, the day of the last payment, ``_delay``, the days it came
    late (0 if it didn't), both null while nothing is paid, and ``_paid``.
    """
    due = [CUST, PREV, "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    instalments = payments.groupBy(*due).agg(
        F.max("DAYS_ENTRY_PAYMENT").alias("_settled"), F.sum(F.coalesce("AMT_PAYMENT", F.lit(0.0))).alias("_paid"))
    late = F.col("_settled") - F.col("DAYS_INSTALMENT")
    return instalments.withColumn("_delay", F.when(late > 0, late).when(late.isNotNull(), F.lit(0.0)))


def late_payment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: how late and how fully it paid its instalments.

    Part payments of one instalment are taken together: it is settled on the
    day of the last one, and its amount due counts once. An instalment without
    a payment day is unpaid and has no delay. Both aggregates combine
    map-side, so an applicant with very many payments stays spread out.
    """
    payments = distinct_rows(dealt(read_table(spark, base, "installments_payments"), PREV))
    return instalments_of(payments).groupBy(CUST).agg(
        F.count(F.lit(1)).alias("INSTALMENTS"), F.count_if(F.col("_settled").isNull()).alias("UNPAID"),
        F.avg((F.col("_delay") > 0).cast("double")).alias("LATE_SHARE"),
        F.avg("_delay").alias("DELAY_MEAN"), F.max("_delay").alias("DELAY_MAX"),
        ratio(F.sum("_paid"), F.sum("AMT_INSTALMENT")).alias("PAID_RATIO"))


def previous_application_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Every earlier application's text columns as one indicator per level."""
    prev = previous_application_rows(spark, base)
    features = one_hot_features(fit_levels(prev, string_columns(prev.schema)))
    return to_long(prev, [PREV], features, value_type="int")


def contract_status_codes(spark: SparkSession, base: str) -> DataFrame:
    """Status code tables of the point-of-sale and card balances.

    The distinct statuses of each table are numbered by a window over that
    small distinct set, in code-point order.
    """
    from pyspark.sql import Window
    parts = []
    for name in ("pos_cash_balance", "credit_card_balance"):
        levels = read_table(spark, base, name).select(
            status_text("NAME_CONTRACT_STATUS").alias("level")).distinct()
        w = Window.orderBy("level")
        parts.append(levels.select(F.lit(name).alias("table_name"), "level",
                                   (F.row_number().over(w) - 1).cast("int").alias("code")))
    return parts[0].unionByName(parts[1])


def status_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per bureau loan and non-null status: how many distinct months had it."""
    months = distinct_table_rows(read_table(spark, base, "bureau_balance"), "bureau_balance", ["STATUS"])
    return (months.where(F.col("STATUS").isNotNull())
                  .groupBy("SK_ID_BUREAU", "STATUS").agg(F.count(F.lit(1)).alias("n")))
