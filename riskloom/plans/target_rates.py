"""Default rates of groups of applicants, for features that must not see the applicant's own label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import named
from riskloom.plans.scoring import FOLDS
from riskloom.sources.tables import read_applications, read_table, string_columns

CUST, LABEL = "SK_ID_CURR", "TARGET"


def out_of_fold_level_rates(spark: SparkSession, base: str) -> DataFrame:
    """Every text column of the applications as the default rate of its level.

    A training applicant's rate comes from the other folds only, a test
    applicant's from all training applicants. Labels are counted once per column,
    level and fold; an applicant then sees the level's total without its own
    fold. Levels are never listed, so a column may have as many as rows. A level
    that the others don't have gets their overall rate.
    """
    apps = read_applications(spark, base)
    columns = string_columns(read_table(spark, base, "application_train").schema)
    known = F.col("split") == "train"
    apps = apps.withColumn("fold", F.when(known, F.pmod(CUST, F.lit(FOLDS)).cast("int")))
    # The level is kept in a struct, in which a null equals a null.
    names = F.lit(columns)
    levels = F.transform(F.array(*map(named, columns)), lambda level, i: F.struct(F.get(names, i).alias("column_name"), level.alias("level")))
    cells = apps.select(CUST, "split", "fold", LABEL, F.explode(levels).alias("cell"))
    counted = cells.where(known).groupBy("cell", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("bad"))
    totals = counted.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                                         F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "bad")))).alias("own"))
    overall = {r["fold"]: (r["n"], r["bad"] or 0) for r in
               apps.where(known).groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("bad")).collect()}
    n_all, bad_all = (sum(v[k] for v in overall.values()) for k in (0, 1))

    def others(fold: int | None) -> float | None:
        n, bad = overall.get(fold, (0, 0))
        return (bad_all - bad) / (n_all - n) if n_all > n else None
    fallback = F.lit(others(None)).cast("double")
    for fold in range(FOLDS):
        fallback = F.when(F.col("fold") == fold, F.lit(others(fold)).cast("double")).otherwise(fallback)
    own = F.when(F.col("fold").isNotNull(), F.element_at("own", F.coalesce("fold", F.lit(-1))))
    n = F.coalesce("n", F.lit(0)) - F.coalesce(own["n"], F.lit(0))
    bad = F.coalesce("bad", F.lit(0)) - F.coalesce(own["bad"], F.lit(0))
    return cells.join(totals, "cell", "left").select(
        CUST, "split", "cell.column_name", n.cast("long").alias("applicants"),
        F.when(n > 0, bad / F.when(n > 0, n)).otherwise(fallback).alias("default_rate"))
