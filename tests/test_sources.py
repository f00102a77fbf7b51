"""Readers: a CSV copy of the tables reads like the Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from riskloom.plans import bureau, profiles, reference_sql
from riskloom.sources.schemas import CREDIT_TABLES
from riskloom.sources.tables import read_table, table_format
from tests.oracle import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def csv_folder(sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"COPY (SELECT * FROM read_parquet('{sf0001}/{name}.parquet')) "
                    f"TO '{folder}/{name}.csv' (HEADER, DELIMITER ',')")
    return str(folder)


@pytest.mark.parametrize("name", CREDIT_TABLES)
def test_csv_reads_like_parquet_with_tokens_nulled(spark, sf0001, csv_folder, name):
    assert table_format(spark, csv_folder, name) == "csv"
    got = read_table(spark, csv_folder, name)
    want = read_table(spark, sf0001, name, missing_tokens=True)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_run_on_csv_tables(spark, sf0001, csv_folder):
    assert_same_rows(bureau.loan_diversity(spark, csv_folder),
                     duckdb_result(reference_sql("loan_diversity"), sf0001))
    assert profiles.installment_profile(spark, csv_folder).count() == \
        profiles.installment_profile(spark, sf0001).count()
