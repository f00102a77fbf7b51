"""Cleaning jobs: repeated rows, orphan rows, keyed upserts of history tables.

History rows are checked against their parent table with semi and anti
joins on the parent's distinct keys, which adaptive execution broadcasts
when they are small and shuffles otherwise. Outputs are written as new
versions, so a rerun replaces the current output without appending twice.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import named
from riskloom.operators.dedup import distinct_rows, distinct_table_rows, tag_orphans
from riskloom.operators.merge import merge_into
from riskloom.session import output_dir
from riskloom.sources.schemas import CREDIT_TABLES, HISTORY_TABLES
from riskloom.sources.sinks import mark_done, new_version
from riskloom.sources.tables import read_table

# Which parent table and key every history table hangs from.
PARENTS = {
    "bureau": ("applications", "SK_ID_CURR"),
    "previous_application": ("applications", "SK_ID_CURR"),
    "bureau_balance": ("bureau", "SK_ID_BUREAU"),
    "pos_cash_balance": ("previous_application", "SK_ID_PREV"),
    "credit_card_balance": ("previous_application", "SK_ID_PREV"),
    "installments_payments": ("previous_application", "SK_ID_PREV"),
}


def _parent_keys(spark: SparkSession, base: str, parent: str, key: str) -> DataFrame:
    if parent == "applications":
        train = read_table(spark, base, "application_train").select(key)
        test = read_table(spark, base, "application_test").select(key)
        return train.unionByName(test)
    return read_table(spark, base, parent).select(key)


def history_ingest(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Deduplicate and quarantine the six history tables; return the counts.

    Every table's distinct rows are tagged against the parent keys and
    written once, partitioned by ``quarantined``: ``<out>/<table>/
    quarantined=false`` is the clean table and ``quarantined=true`` the
    orphans, all in one new version folder. The de-duplicating shuffle runs
    once per table. Returns ``table_name, rows_in, repeats, orphans,
    rows_out``.
    """
    out = new_version(out_base or output_dir(spark, base, "ingest"))
    summaries = []
    for name in HISTORY_TABLES:
        raw = read_table(spark, base, name)
        parent, key = PARENTS[name]
        tagged = tag_orphans(distinct_table_rows(raw, name), _parent_keys(spark, base, parent, key), key)
        tagged.write.partitionBy("quarantined").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}").select(
            F.when(F.col("quarantined").cast("boolean"), F.lit(1)).otherwise(F.lit(2)).alias("_t"))
        tags = raw.select(F.lit(0).alias("_t")).unionByName(written)
        counts = tags.agg(F.count_if(F.col("_t") == 0).alias("rows_in"),
                          F.count_if(F.col("_t") == 1).alias("orphans"),
                          F.count_if(F.col("_t") == 2).alias("rows_out"))
        summaries.append(counts.select(
            F.lit(name).alias("table_name"), "rows_in",
            (F.col("rows_in") - F.col("orphans") - F.col("rows_out")).alias("repeats"),
            "orphans", "rows_out"))
    mark_done(spark, out)
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def table_contents(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, nulls, and what its values add up to.

    ``table_name, column_name, rows, missing, characters, line_feeds, total``:
    text columns are measured in code points and line feeds, numeric ones by
    their sum; what doesn't apply is null.
    """
    none = F.lit(None)
    measures = []
    for field in table.schema:
        c, text = named(field.name), isinstance(field.dataType, T.StringType)
        size = F.coalesce(F.sum(F.length(c)), F.lit(0)) if text else none
        feeds = F.coalesce(F.sum(F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))), F.lit(0)) if text else none
        measures.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("missing"),
            size.cast("long").alias("characters"), feeds.cast("long").alias("line_feeds"),
            (none if text else F.sum(c.cast("double"))).cast("double").alias("total")))
    return table.agg(F.array(*measures).alias("_m")).select(F.lit(name).alias("table_name"), F.inline("_m"))


def csv_extract_ingest(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Load the eight CSV extracts in ``base`` into tables and tell what each column of them holds.

    Quoted values keep their line breaks, commas and quotes however a file is
    split for reading; missing-value tokens become null in every column. A
    record with more fields than its header stops the job, and no table counts
    as loaded before all are.
    """
    out = new_version(out_base or output_dir(spark, base, "extracts"))

    def load(name: str) -> DataFrame:
        read_table(spark, base, name).write.parquet(f"{out}/{name}")
        return table_contents(spark.read.parquet(f"{out}/{name}"), name)
    with ThreadPool(len(CREDIT_TABLES)) as pool:
        contents = pool.map(load, CREDIT_TABLES)
    mark_done(spark, out)
    return reduce(DataFrame.unionByName, contents)


def orphan_balance_rows(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Monthly statuses whose loan is not in bureau, kept as a multiset.

    Every month row is tagged against bureau's loan ids in one pass and
    written once, partitioned by ``quarantined`` (``true`` holds the orphans,
    ``false`` the accepted rows); returns the quarantined rows.
    """
    months = read_table(spark, base, "bureau_balance")
    tagged = tag_orphans(months, read_table(spark, base, "bureau"), "SK_ID_BUREAU")
    out = new_version(out_base or output_dir(spark, base, "quarantine", "bureau_balance"))
    tagged.write.partitionBy("quarantined").parquet(f"{out}/rows")
    mark_done(spark, out)
    rows = spark.read.parquet(f"{out}/rows")
    return rows.where(F.col("quarantined").cast("boolean")).select(*map(named, months.columns))


def installment_dedup(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Payments without exact re-sent copies; distinct part payments all stay."""
    out = new_version(out_base or output_dir(spark, base, "clean", "installments_payments"))
    distinct_rows(read_table(spark, base, "installments_payments")).write.parquet(out)
    return spark.read.parquet(out)


def pos_cash_balance_upsert(spark: SparkSession, base: str, table_base: str | None = None) -> DataFrame:
    """Merge monthly point-of-sale rows into a table keyed by contract and month.

    Rows sharing a key are copies, so one row per key is taken from the
    input; keys already in the table are replaced, new ones inserted.
    """
    keys = ["SK_ID_PREV", "MONTHS_BALANCE"]
    updates = read_table(spark, base, "pos_cash_balance").dropDuplicates(keys)
    table_base = table_base or output_dir(spark, base, "tables", "pos_cash_balance")
    return merge_into(spark, table_base, updates, keys)
