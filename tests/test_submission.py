"""Prediction parsing and the submission file."""

from __future__ import annotations

import os

import pytest

from riskloom.plans import reference_sql, submission
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(submission.prediction_line_parse(spark, base),
                     duckdb_result(reference_sql("prediction_line_parse"), base))


def test_parse_odd_fields(spark):
    # Made-up learner lines: spaces, exponents, a third field, words and infinity.
    rows = [("a", 0, " 0.25 , 7.5E-1 "), ("a", 1, "1,2,3"), ("a", 2, "x,0.5"),
            ("b", 0, "0.1,inf"), ("b", 1, "-.5,+2e+0"), ("a", 3, "0.3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): r for r in submission.parse_lines(lines).collect()}
    assert got[("a", 0)].p1 == 0.75 and got[("a", 0)].ok and got[("a", 0)].position == 0
    assert not got[("a", 1)].ok and got[("a", 1)].p1 == 2.0
    assert got[("a", 2)].p0 is None and not got[("a", 2)].ok
    assert not got[("b", 0)].ok
    assert got[("b", 1)].p0 == -0.5 and got[("b", 1)].ok and got[("b", 1)].position == 5
    assert got[("a", 3)].p1 is None and not got[("a", 3)].ok


def test_submission_matches_reference_sql(spark, sf001, tmp_path):
    out = submission.submission_csv(spark, sf001, out_dir=str(tmp_path), stamp="20270101T000000Z")
    assert_same_rows(out, duckdb_result(reference_sql("submission_csv"), sf001))
    folder = tmp_path / "submission_20270101T000000Z"
    parts = [p for p in os.listdir(folder) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(folder / parts[0]) as fh:
        assert fh.readline().strip() == "SK_ID_CURR,TARGET"
    with pytest.raises(FileExistsError):
        submission.submission_csv(spark, sf001, out_dir=str(tmp_path), stamp="20270101T000000Z")


def test_submission_fails_and_writes_nothing(spark, tmp_path):
    apps = spark.createDataFrame([(3,), (1,), (2,)], "SK_ID_CURR long")
    # Made-up learner lines, one short of the applicants and then one malformed.
    short = spark.createDataFrame([("p", 0, "0.1,0.9"), ("p", 1, "0.2,0.8")],
                                  "file_name string, line_no long, line string")
    with pytest.raises(ValueError):
        submission.pair_predictions(apps, submission.parse_lines(short))
    bad = short.unionByName(spark.createDataFrame([("p", 2, "0.3;0.7")],
                                                  "file_name string, line_no long, line string"))
    with pytest.raises(ValueError):
        submission.pair_predictions(apps, submission.parse_lines(bad))
    good = short.unionByName(spark.createDataFrame([("p", 2, "0.3, 7e-1")],
                                                   "file_name string, line_no long, line string"))
    pairs = {r.SK_ID_CURR: r.TARGET
             for r in submission.pair_predictions(apps, submission.parse_lines(good)).collect()}
    assert pairs == {1: 0.9, 2: 0.8, 3: 0.7}


def test_score_files_read_line_by_line(spark, tmp_path):
    # Made-up score files: carriage returns, spaces, an empty line and no line feed at the end.
    (tmp_path / "b.csv").write_bytes(b"0.1,0.9\r\n 0.2 ,0.8 \n\n0.3,0.7")
    (tmp_path / "a.csv").write_bytes(b"".join(b"%d,0.5\n" % i for i in range(300)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        got = {(r.file_name, r.line_no): r.line for r in submission.read_score_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {("b.csv", i): line for i, line in enumerate(["0.1,0.9", " 0.2 ,0.8 ", "", "0.3,0.7"])}
    assert got == want | {("a.csv", i): f"{i},0.5" for i in range(300)}
