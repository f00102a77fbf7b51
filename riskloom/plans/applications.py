"""Application jobs: ingest, encoding, model-input features and sparse lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_missing_token, named, ratio
from riskloom.functions.formatting import sparse_entries
from riskloom.operators.encode import fit_levels, one_hot_features
from riskloom.operators.numbering import number_rows
from riskloom.operators.reshape import to_long
from riskloom.operators.sparse_text import sparse_lines, write_sparse_text
from riskloom.session import output_dir
from riskloom.sources.schemas import CREDIT_TABLES
from riskloom.sources.sinks import (mark_done, new_version, stored, write_feature_names,
                                    write_parquet_version)
from riskloom.sources.tables import (numeric_columns, read_applications, read_table, table_format,
                                     string_columns, table_path)

CUST = "SK_ID_CURR"
ID_COLUMNS = ("SK_ID_CURR", "TARGET")
PRUNE_THRESHOLD = 0.85
# 2^14 registers: large counts are within 1% of the truth, small ones exact.
SKETCH_BITS = 14


def feature_columns(apps: DataFrame) -> list[str]:
    """Numeric application columns other than the id and label, in table order."""
    return numeric_columns(apps.schema, exclude=ID_COLUMNS)


def text_columns(apps: DataFrame) -> list[str]:
    return string_columns(apps.schema, exclude=ID_COLUMNS + ("split",))


def loan_to_income_column() -> F.Column:
    """Annuity over income, with the unguarded-division cases spelled out."""
    return ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL")


def application_levels(apps: DataFrame) -> dict[str, list[str]]:
    """Levels of every text column pooled over train and test."""
    return fit_levels(apps, text_columns(apps))


def application_feature_exprs(apps: DataFrame,
                              levels: dict[str, list[str]] | None = None) -> list[tuple[str, F.Column]]:
    """Named model-input features: numerics, ``loan_to_income``, indicators."""
    if levels is None:
        levels = application_levels(apps)
    numeric = [(c, named(c).cast("double")) for c in feature_columns(apps)]
    indicators = [(name, expr.cast("double")) for name, expr in one_hot_features(levels)]
    return numeric + [("loan_to_income", loan_to_income_column())] + indicators


# ---- registered jobs ----------------------------------------------------------

def application_ingest(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Both application tables as one applicant table, tokens as nulls, split-tagged.

    Fails when an applicant id occurs twice across the two tables; otherwise
    writes a new version of the applicant table and returns it.
    """
    apps = read_applications(spark, base, missing_tokens=True)
    repeated = apps.groupBy(CUST).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"applicant id {repeated[0][CUST]} occurs more than once")
    out_base = out_base or output_dir(spark, base, "applicants")
    return spark.read.parquet(write_parquet_version(apps, out_base))


def train_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label vector: training applicant ids with their default flag."""
    return read_table(spark, base, "application_train").select(CUST, "TARGET")


def loan_to_income(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant of either table: annuity over total income."""
    apps = read_applications(spark, base)
    return apps.select(CUST, loan_to_income_column().alias("loan_to_income"))


def application_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """One indicator per pooled level of every application text column."""
    apps = read_applications(spark, base)
    features = one_hot_features(application_levels(apps))
    return to_long(apps, [CUST], features, value_type="int")


def application_features(spark: SparkSession, base: str) -> DataFrame:
    """Applications as model input, long form: one row per applicant and feature."""
    apps = read_applications(spark, base)
    return to_long(apps, [CUST, "split"], application_feature_exprs(apps))


def application_column_pruning(spark: SparkSession, base: str) -> DataFrame:
    """Training null share of every application column and whether it is kept."""
    train = read_table(spark, base, "application_train", missing_tokens=True)
    columns = [c for c in train.columns if c not in ID_COLUMNS]
    shares = train.agg(*[F.avg(named(c).isNull().cast("double")).alias(f"_s{i}")
                         for i, c in enumerate(columns)])
    out = to_long(shares, [], [(c, F.col(f"_s{i}")) for i, c in enumerate(columns)],
                  feature_col="column_name", value_col="null_share")
    return out.withColumn("kept", F.col("null_share") < F.lit(PRUNE_THRESHOLD))


def missing_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per text column of both application tables: nulls and raw missing tokens."""
    parts = []
    for name in ("application_train", "application_test"):
        df = read_table(spark, base, name)
        cols = string_columns(df.schema)
        agg = df.agg(*[x for i, c in enumerate(cols) for x in (
            F.count_if(named(c).isNull()).alias(f"_n{i}"),
            F.count_if(is_missing_token(c)).alias(f"_t{i}"))])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(f"_n{i}").cast("long").alias("nulls"),
                                   F.col(f"_t{i}").cast("long").alias("tokens"))
                          for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def categorical_columns(spark: SparkSession, base: str) -> DataFrame:
    """The text-typed columns of each credit table with their 0-based position.

    The types come from the tables' own Parquet footers; a table kept as CSV
    has no stored types, so those it is read with are used.
    """
    rows = []
    for name in CREDIT_TABLES:
        if table_format(spark, base, name) == "csv":
            schema = read_table(spark, base, name).schema
        else:
            schema = spark.read.parquet(table_path(base, name)).schema
        for pos, field in enumerate(schema.fields):
            if field.dataType.typeName() == "string":
                rows.append((name, field.name, pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def categorical_cardinality_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-null levels of every text column of the credit tables.

    All text columns of all tables are unpivoted to ``(table_name,
    column_name, value)`` rows, and one HyperLogLog sketch is kept per column.
    The sketches merge map-side, so the shuffle carries one compact sketch per
    column and partition instead of the values. A column whose values are all
    null gives 0.
    """
    parts = []
    for name in CREDIT_TABLES:
        df = read_table(spark, base, name)
        cols = string_columns(df.schema)
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), named(c).alias("value"))
                          for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    # A sketch passes over empty strings, so every value gets a mark before it.
    marked = F.concat(F.lit("="), F.col("value"))
    return values.groupBy("table_name", "column_name").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, SKETCH_BITS)), F.lit(0)).cast("double").alias("levels"))


def _known(df: DataFrame, features: list[str]) -> list[F.Column]:
    """The ``features`` of ``df``; one that it doesn't have is missing."""
    return [named(c) if c in df.columns else F.lit(None) for c in features]


def sparse_feature_entries(spark: SparkSession, base: str) -> DataFrame:
    """Stored entries of the numeric application matrix, one row each."""
    train = read_table(spark, base, "application_train")
    test = read_table(spark, base, "application_test")
    features = feature_columns(train)
    parts = [df.select(CUST, F.inline(sparse_entries(_known(df, features)))) for df in (train, test)]
    return parts[0].unionByName(parts[1])


def application_train_sparse_lines(spark: SparkSession, base: str,
                                   out_base: str | None = None) -> DataFrame:
    """Labelled sparse lines of the training applications, written in id order."""
    train = read_table(spark, base, "application_train")
    features = feature_columns(train)
    out = new_version(out_base or output_dir(spark, base, "exports", "application_train"))
    write_sparse_text(train, f"{out}/lines", features, "TARGET", order_key=CUST)
    write_feature_names(spark, features, f"{out}/features")
    mark_done(spark, out)
    return sparse_lines(train, [CUST], features, "TARGET")


def application_test_sparse_lines(spark: SparkSession, base: str,
                                  out_base: str | None = None) -> DataFrame:
    """Unlabelled sparse lines of the test applications plus the row manifest."""
    features = feature_columns(read_table(spark, base, "application_train"))
    test = number_rows(read_table(spark, base, "application_test"), [F.col(CUST).asc()], "row_no")
    out = new_version(out_base or output_dir(spark, base, "exports", "application_test"))
    write_sparse_text(test, f"{out}/lines", _known(test, features))
    test.select("row_no", CUST).write.parquet(f"{out}/manifest")
    mark_done(spark, out)
    return sparse_lines(test, [CUST, "row_no"], _known(test, features))


def latest_application_features(spark: SparkSession, base: str) -> DataFrame:
    """Model input of the applications and each applicant's latest earlier application.

    The latest is the one decided last, ties by the greatest id. Its columns
    join the application's as ``LAST_<column>``, and every column of the wider
    table becomes features. One aggregate picks the rows, so all but one per
    applicant and input part are gone before the shuffle.
    """
    earlier = read_table(spark, base, "previous_application", missing_tokens=True)
    columns = [c for c in earlier.columns if c not in (CUST, "SK_ID_PREV")]
    row = F.struct(*[named(c).alias(f"LAST_{c}") for c in columns])
    # Nulls come first in the order of structs, so a missing day is never the latest.
    latest = earlier.groupBy(CUST).agg(F.max_by(row, F.struct("DAYS_DECISION", "SK_ID_PREV")).alias("_last"))
    wide = read_applications(spark, base).join(latest, CUST, "left")
    wide = stored(wide.select(*map(named, wide.drop("_last").columns), "_last.*"))
    return to_long(wide, [CUST, "split"], application_feature_exprs(wide))


def previous_application_sparse_export(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Single earlier applications as sparse text, labelled with their applicant's default flag.

    Fields are joined by tabs and read ``index=value``. Writes ``train``,
    ``test`` and the feature names that define the indices.
    """
    earlier = read_table(spark, base, "previous_application")
    features = numeric_columns(earlier.schema, exclude=("SK_ID_PREV", CUST))
    applicants = read_applications(spark, base).select(CUST, "split", F.col("TARGET").alias("_label"))
    rows = stored(earlier.select("SK_ID_PREV", CUST, *map(named, features)).join(applicants, CUST))
    out = new_version(out_base or output_dir(spark, base, "exports", "previous_application"))
    parts = []
    for split, label in (("train", "_label"), ("test", None)):
        own = rows.where(F.col("split") == split)
        write_sparse_text(own, f"{out}/{split}", features, label, order_key="SK_ID_PREV", item_sep="\t", pair_sep="=")
        parts.append(sparse_lines(own, ["SK_ID_PREV", "split"], features, label, item_sep="\t", pair_sep="="))
    write_feature_names(spark, features, f"{out}/features")
    mark_done(spark, out)
    return parts[0].unionByName(parts[1])
