"""Streaming history profiles and the de-duplicated month stream.

Every job has three layers:

* ``*_updates(stream)`` - the streaming plan: de-duplicate, then aggregate
  per key with the same expressions as the batch job;
* ``start_*(spark, base, out, ...)`` - start it against table folder
  ``base`` with results and checkpoint under ``out``;
* the registered job ``(spark, base)`` - process what has arrived, then
  return the current result, which equals the batch job over the same rows.

Re-sent rows are dropped by Spark's streaming deduplication on the key the
table promises to identify copies by (every column where it promises
none), so a copy arriving in a later batch is still counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import status_text
from riskloom.operators.encode import apply_codes, fit_codes
from riskloom.plans.bureau import BALANCE_SUMMARY_COLUMNS, bureau_loans, month_summary
from riskloom.plans.profiles import payment_profile
from riskloom.session import ensure_checkpoint_dir, folder_key, output_dir
from riskloom.sources.schemas import COPY_KEYS as COPY_KEYS_OF_TABLES
from riskloom.sources.tables import numeric_columns
from riskloom.streaming.sinks import (current_rows, run_to_end, start_append_stream,
                                      start_update_stream, use_rocksdb_state)
from riskloom.streaming.sources import table_stream

CUST, PREV, LOAN, MONTH = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU", "MONTHS_BALANCE"
# Columns whose equal values mark re-sent copies of one row (every column
# for the payments, which promise none).
COPY_KEYS = {table: list(COPY_KEYS_OF_TABLES[table])
             for table in ("bureau_balance", "pos_cash_balance", "credit_card_balance")}
COPY_KEYS["installments_payments"] = None

# DuckDB statement of the de-duplicated month stream's final content.
DISTINCT_MONTHS_SQL = "SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance"


def drop_resent(stream: DataFrame, table: str) -> DataFrame:
    keys = COPY_KEYS[table]
    return stream.dropDuplicates(keys) if keys else stream.dropDuplicates()


def _out(spark: SparkSession, job: str, base: str, out: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return out or output_dir(spark, base, "streams", job)


def _start(spark: SparkSession, updates: DataFrame, out: str, trigger: dict | None,
           name: str) -> StreamingQuery:
    use_rocksdb_state(spark)
    return start_update_stream(updates, out, trigger=trigger, query_name=f"{name}_{folder_key(out)}")


# ---- payments -----------------------------------------------------------------

def installment_profile_updates(stream: DataFrame) -> DataFrame:
    return payment_profile(drop_resent(stream, "installments_payments"))


def start_installment_profile(spark: SparkSession, base: str, out: str, *,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, base, "installments_payments",
                          max_files_per_trigger=max_files_per_trigger)
    return _start(spark, installment_profile_updates(stream), out, trigger, "installment_profile")


def installment_profile_current(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, [CUST])


def installment_profile_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-applicant payment mean, maximum and minimum, kept current from the stream."""
    out = _out(spark, "installment_profile", base, out)
    run_to_end(start_installment_profile(spark, base, out))
    return installment_profile_current(spark, out)


# ---- bureau months ------------------------------------------------------------

def balance_history_updates(stream: DataFrame) -> DataFrame:
    return month_summary(drop_resent(stream, "bureau_balance"))


def start_balance_history(spark: SparkSession, base: str, out: str, *,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, base, "bureau_balance", max_files_per_trigger=max_files_per_trigger)
    return _start(spark, balance_history_updates(stream), out, trigger, "balance_history")


def balance_history_current(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Every distinct loan of bureau with its current month summary (null without months).

    Months of loans missing from bureau stay in the state but are left out
    here, so a loan that appears in bureau later picks its months up.
    """
    ids = bureau_loans(spark, base).select(LOAN).distinct()
    summary = current_rows(spark, out, [LOAN])
    return ids.join(summary, LOAN, "left").select(LOAN, *BALANCE_SUMMARY_COLUMNS)


def balance_history_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each bureau loan's monthly status summary, kept current from the month stream."""
    out = _out(spark, "balance_history", base, out)
    run_to_end(start_balance_history(spark, base, out))
    return balance_history_current(spark, base, out)


def start_bureau_balance_dedup(spark: SparkSession, base: str, out: str, *,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, base, "bureau_balance", max_files_per_trigger=max_files_per_trigger)
    use_rocksdb_state(spark)
    return start_append_stream(drop_resent(stream, "bureau_balance"), out, trigger=trigger,
                               query_name=f"bureau_balance_dedup_{folder_key(out)}")


def bureau_balance_stream_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every loan-month of the month stream, appended once to the output table."""
    out = _out(spark, "bureau_balance_dedup", base, out)
    run_to_end(start_bureau_balance_dedup(spark, base, out))
    return spark.read.parquet(f"{out}/rows").select(LOAN, MONTH, "STATUS")


# ---- contract balances with status codes ------------------------------------

def status_profile_updates(stream: DataFrame, table: str) -> DataFrame:
    """Means of the numeric columns, the set of status texts and the greatest one.

    The set holds at most one entry per status level, so the state per
    applicant stays small. Codes are assigned when the result is read,
    because a level arriving later shifts the codes of the levels after it.
    """
    numeric = numeric_columns(stream.schema, exclude=(PREV, CUST))
    rows = drop_resent(stream, table)
    return rows.groupBy(CUST).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric],
        F.collect_set(status_text("NAME_CONTRACT_STATUS")).alias("_statuses"),
        F.max(status_text("NAME_CONTRACT_STATUS")).alias("_top"))


def status_profile_current(spark: SparkSession, out: str) -> DataFrame:
    """The current profile, with codes fitted over every status seen so far."""
    current = current_rows(spark, out, [CUST])
    codes = fit_codes(current.select(F.explode("_statuses").alias("status")), "status")
    numeric = [c for c in current.columns if c not in (CUST, "_statuses", "_top")]
    return current.select(CUST, *numeric,
                          F.size("_statuses").cast("long").alias("NUNIQUE_STATUS"),
                          apply_codes("_top", codes).cast("long").alias("NUNIQUE_STATUS2"))


def start_status_profile(spark: SparkSession, base: str, table: str, out: str, *,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = table_stream(spark, base, table, max_files_per_trigger=max_files_per_trigger)
    return _start(spark, status_profile_updates(stream, table), out, trigger, f"{table}_profile")


def pos_cash_profile_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-applicant point-of-sale means and status features, kept current from the stream."""
    out = _out(spark, "pos_cash_profile", base, out)
    run_to_end(start_status_profile(spark, base, "pos_cash_balance", out))
    return status_profile_current(spark, out)


def credit_card_profile_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-applicant card balance means and status features, kept current from the stream."""
    out = _out(spark, "credit_card_profile", base, out)
    run_to_end(start_status_profile(spark, base, "credit_card_balance", out))
    return status_profile_current(spark, out)
