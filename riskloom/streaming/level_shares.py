"""Streaming profiles with the mean of every number and the share of every text level.

The changelog holds one row per applicant and number (its mean) and one per
applicant and level that it has (how many rows have it). Shares are formed when
the table is read: a level that arrives late then gives every applicant a row,
and a new row of an applicant changes all its shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import named
from riskloom.operators.dedup import distinct_table_rows
from riskloom.plans.bureau import loan_enrichment
from riskloom.session import ensure_checkpoint_dir, output_dir
from riskloom.sources.tables import numeric_columns, string_columns
from riskloom.streaming.sinks import current_rows, run_to_end, start_update_stream, use_rocksdb_state
from riskloom.streaming.sources import table_stream

CUST, LOAN = "SK_ID_CURR", "SK_ID_BUREAU"
#: What a changelog row is about: a column and, if it is text, one of its levels; no column stands for all rows.
KEYS = [CUST, "column", "level"]


def column_facts(rows: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """``KEYS, mean, n`` over the applicant's rows; ``rows`` may be a stream."""
    nothing = F.lit(None).cast("string")

    def fact(column: F.Column, level: F.Column, value: F.Column) -> F.Column:
        return F.struct(column.alias("column"), level.alias("level"), value.cast("double").alias("value"))
    facts = [fact(nothing, nothing, F.lit(None))]
    facts += [fact(F.lit(c), nothing, named(c)) for c in numeric_columns(rows.schema, exclude=ids)]
    facts += [fact(F.lit(c), named(c), F.lit(None)) for c in string_columns(rows.schema, exclude=ids)]
    texts = string_columns(rows.schema, exclude=ids)
    long = rows.select(CUST, F.inline(F.array(*facts)))
    return long.where(F.col("level").isNotNull() | F.col("column").isNull() | ~F.col("column").isin(texts)) \
               .groupBy(*KEYS).agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))


def current_profile(spark: SparkSession, out: str, count_name: str) -> DataFrame:
    """``SK_ID_CURR, feature, value``: means, shares of all levels seen so far and the row count."""
    facts = current_rows(spark, out, KEYS)
    totals = facts.where("column is null").select(CUST, F.col("n").cast("double").alias("_rows"))
    means = facts.where("column is not null and level is null").select(CUST, F.col("column").alias("feature"), F.col("mean").alias("value"))
    had = facts.where("level is not null").select(CUST, "column", "level", "n")
    levels = [F.struct(F.lit(r["column"]).alias("column"), F.lit(r["level"]).alias("level"))
              for r in had.select("column", "level").distinct().collect()]
    grid = totals.select(CUST, "_rows", F.inline(F.array(*levels))) if levels else had.withColumn("_rows", F.lit(1.0)).drop("n")
    shares = grid.join(had, KEYS, "left").select(
        CUST, F.concat_ws("_", "column", "level").alias("feature"), (F.coalesce("n", F.lit(0)) / F.col("_rows")).alias("value"))
    counts = totals.select(CUST, F.lit(count_name).alias("feature"), F.col("_rows").alias("value"))
    return means.unionByName(shares).unionByName(counts)


def start_previous_application_profile(spark: SparkSession, base: str, out: str, *, trigger: dict | None = None,
                                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the facts about earlier applications current; their table has no repeated rows."""
    use_rocksdb_state(spark)
    stream = table_stream(spark, base, "previous_application", max_files_per_trigger=max_files_per_trigger)
    return start_update_stream(column_facts(stream, ("SK_ID_PREV", CUST)), out, trigger=trigger)


def previous_application_profile_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Means, level shares and count of each applicant's earlier applications, kept current from the stream."""
    ensure_checkpoint_dir(spark)
    out = out or output_dir(spark, base, "streams", "previous_application_profile")
    run_to_end(start_previous_application_profile(spark, base, out))
    return current_profile(spark, out, "nb_app")


def _bureau_batch(out: str):
    """Lands the rows of a batch, then works out the applicants anew whom they concern.

    A late loan changes the gaps of the applicant's other loans, so sums can't
    be carried on. A batch that is repeated writes the same folders again.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def landed(table: str) -> DataFrame:
            batch.where(F.col(table).isNotNull()).select(f"{table}.*") \
                 .write.mode("overwrite").parquet(f"{out}/{table}/batch_id={batch_id}")
            return spark.read.parquet(f"{out}/{table}").where(F.col("batch_id") <= batch_id)
        loans, months = landed("bureau"), landed("bureau_balance")
        new_months = months.where(F.col("batch_id") == batch_id).select(LOAN).distinct()
        concerned = loans.where(F.col("batch_id") == batch_id).select(CUST).unionByName(
            loans.join(new_months, LOAN, "left_semi").select(CUST)).distinct()
        own = loans.drop("batch_id").join(concerned, CUST, "left_semi")
        own = distinct_table_rows(own, "bureau", own.columns).checkpoint()
        theirs = months.join(own.select(LOAN), LOAN, "left_semi")
        enriched = loan_enrichment(own, distinct_table_rows(theirs, "bureau_balance", ["STATUS"]))
        column_facts(enriched, (LOAN, CUST)).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
    return apply


def start_bureau_profile(spark: SparkSession, base: str, out: str, *, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the facts about enriched loans current while loans and their months arrive."""
    ensure_checkpoint_dir(spark)
    streams = {t: table_stream(spark, base, t, max_files_per_trigger=max_files_per_trigger)
               for t in ("bureau", "bureau_balance")}
    rows = {t: F.struct(*map(named, s.columns)) for t, s in streams.items()}
    loans, months = (streams[t].select(rows[t].alias(t)) for t in streams)
    both = loans.unionByName(months, allowMissingColumns=True)
    return (both.writeStream.foreachBatch(_bureau_batch(out)).option("checkpointLocation", f"{out}/checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())


def bureau_profile_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The enriched bureau profile, kept current from the streams of loans and months."""
    out = out or output_dir(spark, base, "streams", "bureau_profile")
    run_to_end(start_bureau_profile(spark, base, out))
    return current_profile(spark, out, "buro_count")
