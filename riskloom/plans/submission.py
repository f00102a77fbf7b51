"""Learner predictions back to applicants, and the submission file.

The learner writes one headerless line per test applicant. Lines are
numbered in ``(file_name, line_no)`` order and applicants in ascending id
with distributed row numbers, then paired by number with an equi-join; no
global window or driver-side zip is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.numbering import number_rows
from riskloom.session import ensure_checkpoint_dir, output_dir
from riskloom.sources.sinks import path_exists, utc_stamp
from riskloom.sources.tables import read_table

CUST = "SK_ID_CURR"
# A field reads as a number when it is a decimal literal with an optional
# exponent, or one of the spellings of infinity and not-a-number.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(inf|infinity|nan)$"


def read_score_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of the headerless text files in ``folder``.

    Lines end with a line feed, with or without a carriage return before it.
    Large files are read in blocks by many tasks; a line's number is its place
    in its block plus the lines of the blocks before. Only the table of blocks
    is ordered.
    """
    ensure_checkpoint_dir(spark)
    block = ["file_name", "_start"]
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", r"\r\z", "").alias("line")).checkpoint()
    blocks = lines.groupBy(*block).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_start")) - F.col("_n")
    placed = blocks.select(*block, (before - F.col("_first")).alias("_shift"))
    return lines.join(placed, block).select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def parse_field(field: F.Column) -> F.Column:
    """A trimmed text field as a double, or null when it is not a number."""
    f = F.trim(field)
    ok = f.rlike(_NUMBER) | F.lower(f).rlike(_SPECIAL)
    return F.when(ok, f.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, position, p0, p1, ok`` for every prediction line."""
    numbered = number_rows(lines, [F.col("file_name").asc(), F.col("line_no").asc()], "position")
    parts = F.split(F.col("line"), ",")
    p0, p1 = parse_field(parts.getItem(0)), parse_field(F.get(parts, 1))
    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    out = numbered.select("file_name", "line_no", "position", p0.alias("p0"), p1.alias("p1"),
                          F.size(parts).alias("_n"))
    return out.select("file_name", "line_no", "position", "p0", "p1",
                      ((F.col("_n") == 2) & finite(F.col("p0")) & finite(F.col("p1"))).alias("ok"))


def prediction_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parse the learner's score lines into two numbers with their global position."""
    return parse_lines(read_table(spark, base, "prediction_lines"))


def pair_predictions(applicants: DataFrame, parsed: DataFrame) -> DataFrame:
    """Applicant n (ascending id) with line n; fails on a count or format mismatch."""
    numbered = number_rows(applicants.select(CUST), [F.col(CUST).asc()], "position")
    checks = parsed.agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(~F.col("ok")).alias("bad")).collect()[0]
    n_apps = numbered.count()
    if checks["bad"]:
        raise ValueError(f"{checks['bad']} prediction lines do not hold exactly two numbers")
    if checks["lines"] != n_apps:
        raise ValueError(f"{n_apps} test applicants but {checks['lines']} prediction lines")
    return numbered.join(parsed.select("position", F.col("p1").alias("TARGET")), "position") \
                   .select(CUST, "TARGET")


def submission_csv(spark: SparkSession, base: str, out_dir: str | None = None,
                   stamp: str | None = None, score_files: str | None = None) -> DataFrame:
    """Pair test applicants with the default probability and write the CSV.

    The scores come from the text files in the folder ``score_files`` if given,
    else from the table ``prediction_lines``.

    The output folder is named by a UTC run stamp to the second and is never
    overwritten: an existing stamp is an error. Nothing is written when the
    checks fail.
    """
    lines = read_score_files(spark, score_files) if score_files else read_table(spark, base, "prediction_lines")
    pairs = pair_predictions(read_table(spark, base, "application_test"), parse_lines(lines))
    out_dir = out_dir or output_dir(spark, base, "submissions")
    path = f"{out_dir.rstrip('/')}/submission_{stamp or utc_stamp()}"
    if path_exists(spark, path):
        raise FileExistsError(path)
    pairs.orderBy(CUST).write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.option("header", True).schema("SK_ID_CURR long, TARGET double").csv(path)
