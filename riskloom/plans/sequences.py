"""Jobs that look at an applicant over time: a month-by-month panel and past decisions as training examples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.dedup import dealt as _dealt
from riskloom.operators.dedup import distinct_rows, distinct_table_rows
from riskloom.plans.bureau import bureau_loans
from riskloom.plans.profiles import instalments_of
from riskloom.sources.tables import read_table

CUST, PREV, LOAN, MONTH = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU", "MONTHS_BALANCE"
#: Monthly loan statuses that tell how late a payment was.
DELAY_STATUSES = ("0", "1", "2", "3", "4", "5")
PANEL = {"LOANS": "long", "LOANS_WORST": "int", "CONTRACTS": "long", "INSTALMENTS_LEFT": "double", "CARDS": "long",
         "CARD_BALANCE": "double", "CARD_LIMIT": "long", "DAYS_LATE": "long"}


def applicant_month_panel(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant and month with any record: its bureau loans, instalment contracts and cards side by side.

    The three monthly tables are stacked under the panel's columns and
    aggregated once, so an applicant with very many records is combined before
    the shuffle and no table waits for another. Months of loans that are not in
    bureau have no applicant and are left out.
    """
    def rows(table: DataFrame, **own: Column) -> DataFrame:
        return table.select(CUST, MONTH, *[own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PANEL.items()])
    one = F.lit(1)
    months = distinct_table_rows(_dealt(read_table(spark, base, "bureau_balance"), LOAN), "bureau_balance", ["STATUS"])
    loans = months.join(bureau_loans(spark, base).select(LOAN, CUST), LOAN)
    contracts = distinct_table_rows(_dealt(read_table(spark, base, "pos_cash_balance"), PREV, MONTH), "pos_cash_balance")
    cards = distinct_table_rows(read_table(spark, base, "credit_card_balance"), "credit_card_balance")
    stacked = reduce(DataFrame.unionByName, [
        rows(loans, LOANS=one, LOANS_WORST=F.when(F.col("STATUS").isin(*DELAY_STATUSES), F.col("STATUS"))),
        rows(contracts, CONTRACTS=one, INSTALMENTS_LEFT=F.col("CNT_INSTALMENT_FUTURE"), DAYS_LATE=F.col("SK_DPD")),
        rows(cards, CARDS=one, CARD_BALANCE=F.col("AMT_BALANCE"), CARD_LIMIT=F.col("AMT_CREDIT_LIMIT_ACTUAL"), DAYS_LATE=F.col("SK_DPD"))])
    return stacked.groupBy(CUST, MONTH).agg(
        F.count("LOANS").alias("LOANS"), F.max("LOANS_WORST").alias("LOANS_WORST"),
        F.count("CONTRACTS").alias("CONTRACTS"), F.sum("INSTALMENTS_LEFT").alias("INSTALMENTS_LEFT"),
        F.count("CARDS").alias("CARDS"), F.sum("CARD_BALANCE").alias("CARD_BALANCE"), F.sum("CARD_LIMIT").alias("CARD_LIMIT"),
        F.max("DAYS_LATE").alias("DAYS_LATE"))


def _dated(table: DataFrame, kind: str, day: str | Column, amount: str | None = None) -> DataFrame:
    """Events of one kind; amounts are decimals, so that sums of them can be taken apart again exactly."""
    value = F.lit(0) if amount is None else F.coalesce(F.col(amount).try_cast("decimal(28,6)"), F.lit(0))
    contract = F.col(PREV) if PREV in table.columns else F.lit(None)
    return table.select(CUST, contract.cast("long").alias(PREV), F.lit(kind).alias("kind"),
                        (F.col(day) if isinstance(day, str) else day).cast("double").alias("day"), value.cast("decimal(28,6)").alias("total"))


def _by_day(events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number and total of the events per day and kind, listed for each of ``keys``.

    A list is bounded by the days that a history spans, not by its rows, and
    events of a day are combined before the shuffle.
    """
    days = events.where("day is not null").groupBy(*keys, "kind", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    return days.groupBy(*keys).agg(F.collect_list(F.struct("kind", "day", "n", "total")).alias(name))


def earlier_contract_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Every approved earlier application: what was known of the applicant on its day, and how it was paid.

    Nothing dated on the day of the decision or later reaches a feature.
    Payments of the contract itself are its outcome, not a feature.
    """
    earlier = read_table(spark, base, "previous_application")
    loans = bureau_loans(spark, base)
    payments = distinct_rows(read_table(spark, base, "installments_payments"))
    # A loan that ended before it was opened was never open.
    closed = F.greatest("DAYS_ENDDATE_FACT", F.col("DAYS_CREDIT").cast("double"))
    late = payments.where("DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT")
    paid = _dated(payments, "paid", "DAYS_ENTRY_PAYMENT").unionByName(_dated(late, "late", "DAYS_ENTRY_PAYMENT"))
    history = _by_day(reduce(DataFrame.unionByName, [
        paid, _dated(earlier, "applied", "DAYS_DECISION"),
        _dated(earlier.where("NAME_CONTRACT_STATUS = 'Refused'"), "refused", "DAYS_DECISION"),
        _dated(loans, "opened", "DAYS_CREDIT", "AMT_CREDIT_SUM"),
        _dated(loans.where("DAYS_ENDDATE_FACT is not null"), "closed", closed, "AMT_CREDIT_SUM")]), [CUST], "_all")
    outcome = instalments_of(payments).groupBy(PREV).agg(
        F.count_if(F.col("_settled").isNull()).alias("UNPAID"), F.max("_delay").alias("DELAY_MAX"))
    decisions = earlier.where("NAME_CONTRACT_STATUS = 'Approved' and DAYS_DECISION is not null").select(PREV, CUST, "DAYS_DECISION")
    known = decisions.join(outcome, PREV, "left").join(_by_day(paid, [CUST, PREV], "_own"), [CUST, PREV], "left").join(history, CUST, "left")

    def told(kind: str, field: str, of: str = "_all") -> Column:
        before = F.filter(of, lambda e: (e["kind"] == kind) & (e["day"] < F.col("DAYS_DECISION")))
        zero = F.lit(0).cast("long" if field == "n" else "decimal(38,6)")
        return F.coalesce(F.aggregate(before, zero, lambda total, e: (total + e[field]).cast("long" if field == "n" else "decimal(38,6)")), zero)
    settled = told("paid", "n") - told("paid", "n", "_own")
    return known.select(
        PREV, CUST, told("applied", "n").alias("APPLICATIONS"), told("refused", "n").alias("REFUSED"),
        (told("opened", "n") - told("closed", "n")).alias("OPEN_LOANS"),
        (told("opened", "total") - told("closed", "total")).cast("double").alias("OPEN_CREDIT"), settled.alias("PAYMENTS"),
        F.when(settled > 0, (told("late", "n") - told("late", "n", "_own")) / settled).alias("LATE_SHARE"), "UNPAID", "DELAY_MAX")
