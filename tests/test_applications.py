"""Application jobs against their DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.plans import applications
from riskloom.sources.schemas import SCHEMAS
from tests.oracle import duckdb_result

JOBS = {
    "train_labels": applications.train_labels,
    "loan_to_income": applications.loan_to_income,
    "application_one_hot": applications.application_one_hot,
    "application_features": applications.application_features,
    "application_column_pruning": applications.application_column_pruning,
    "missing_token_counts": applications.missing_token_counts,
    "sparse_feature_entries": applications.sparse_feature_entries,
    "application_train_sparse_lines": applications.application_train_sparse_lines,
    "application_test_sparse_lines": applications.application_test_sparse_lines,
}


def _applicants(spark, table, ids, **more):
    """Applicants with nothing known but their ids and the columns in ``more``."""
    schema = SCHEMAS[table]
    rows = spark.createDataFrame([(i, *[None] * (len(schema) - 1)) for i in ids], schema)
    return rows.withColumns({name: F.lit(value) for name, value in more.items()})


def test_ingest_rejects_repeated_ids(spark, tmp_path):
    # Made-up applicant tables where one id is both a training and a test row.
    train = _applicants(spark, "application_train", [1, 2])
    test = _applicants(spark, "application_test", [2])
    train.write.parquet(str(tmp_path / "application_train.parquet"))
    test.write.parquet(str(tmp_path / "application_test.parquet"))
    with pytest.raises(ValueError, match="applicant id 2 occurs more than once"):
        applications.application_ingest(spark, str(tmp_path), out_base=str(tmp_path / "out"))


def test_ingest_nulls_tokens_and_tags_split(spark, sf001):
    out = applications.application_ingest(spark, sf001)
    assert out.where(F.col("OCCUPATION_TYPE").isin("NA", "N/A", "null", "")).count() == 0
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["test"] > 0 and counts["train"] > 0
    assert out.where((F.col("split") == "test") & F.col("TARGET").isNotNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cardinality_estimate_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): r.levels
           for r in applications.categorical_cardinality_estimate(spark, base).collect()}
    expected = {}
    for table, column in got:
        n = duckdb_result(f'SELECT count(DISTINCT "{column}") AS n FROM {table}', base)["n"][0]
        expected[(table, column)] = float(n)
    listed = {(r.table_name, r.column_name)
              for r in applications.categorical_columns(spark, base).collect()}
    assert set(got) == listed
    for key, n in expected.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_undeclared_columns_reach_the_features(spark, tmp_path, file_format):
    # Made-up applicants with two columns that the library knows nothing about.
    for table, ids in (("application_train", [1, 2]), ("application_test", [3])):
        rows = _applicants(spark, table, ids, SHOE_SIZE=41.5, HAIR="4D")
        rows.write.option("header", True).format(file_format).save(str(tmp_path / f"{table}.{file_format}"))
    base = str(tmp_path)
    got = {(r.SK_ID_CURR, r.feature): r.value for r in applications.application_features(spark, base).collect()}
    assert [got[i, "SHOE_SIZE"] for i in (1, 2, 3)] == [41.5] * 3
    assert [got[i, "HAIR_4D"] for i in (1, 2, 3)] == [1.0] * 3
    shares = {r.column_name: r.kept for r in applications.application_column_pruning(spark, base).collect()}
    assert list(shares)[-2:] == ["SHOE_SIZE", "HAIR"] and shares["HAIR"] and not shares["CODE_GENDER"]
    assert applications.application_test_sparse_lines(spark, base, str(tmp_path / "out")).first().line.endswith(":41.500000")
