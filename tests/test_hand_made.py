"""Jobs over all credit tables, against results worked out by hand for three applicants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import streaming
from riskloom.plans import applicants, applications, bureau, profiles
from tests.oracle import assert_same_rows, duckdb_result
from tests.small_tables import write_tables


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    # Made-up applicants, loans and payments; one loan and one month were sent twice.
    old = dict(SK_ID_CURR=1, SK_ID_BUREAU=11, CREDIT_ACTIVE="Closed", CREDIT_TYPE="Card", DAYS_CREDIT=-100,
               DAYS_CREDIT_ENDDATE=-10.0, AMT_CREDIT_SUM=1000.0)
    new = dict(SK_ID_CURR=1, SK_ID_BUREAU=12, CREDIT_ACTIVE="Active", CREDIT_TYPE="Card", DAYS_CREDIT=-40,
               DAYS_CREDIT_ENDDATE=200.0, AMT_CREDIT_SUM=2000.0, AMT_CREDIT_SUM_DEBT=500.0,
               AMT_CREDIT_SUM_OVERDUE=50.0, CNT_CREDIT_PROLONG=1)
    month = dict(SK_ID_BUREAU=11, MONTHS_BALANCE=-1, STATUS="C")
    return write_tables(
        spark, str(tmp_path_factory.mktemp("credit")),
        application_train=[
            dict(SK_ID_CURR=1, TARGET=0, CODE_GENDER="F", AMT_INCOME_TOTAL=100.0, AMT_ANNUITY=10.0),
            dict(SK_ID_CURR=2, TARGET=1, CODE_GENDER="M", AMT_INCOME_TOTAL=50.0)],
        application_test=[dict(SK_ID_CURR=3, CODE_GENDER="F", AMT_INCOME_TOTAL=40.0, AMT_ANNUITY=10.0)],
        bureau=[old, new, new],
        bureau_balance=[month, month, dict(month, MONTHS_BALANCE=-2, STATUS="0"), dict(month, SK_ID_BUREAU=99)],
        previous_application=[
            dict(SK_ID_PREV=21, SK_ID_CURR=1, NAME_CONTRACT_STATUS="Approved", DAYS_DECISION=-9, AMT_CREDIT=1.5),
            dict(SK_ID_PREV=22, SK_ID_CURR=1, NAME_CONTRACT_STATUS="Refused", DAYS_DECISION=-9, AMT_CREDIT=0.0),
            dict(SK_ID_PREV=23, SK_ID_CURR=1, NAME_CONTRACT_STATUS="Refused"),
            dict(SK_ID_PREV=24, SK_ID_CURR=3, NAME_CONTRACT_STATUS="Approved", DAYS_DECISION=-3, AMT_CREDIT=2.0)],
        pos_cash_balance=[
            dict(SK_ID_PREV=21, SK_ID_CURR=1, MONTHS_BALANCE=-1, NAME_CONTRACT_STATUS="Signed", SK_DPD=4),
            dict(SK_ID_PREV=21, SK_ID_CURR=1, MONTHS_BALANCE=-2, NAME_CONTRACT_STATUS="Active", SK_DPD=0)],
        installments_payments=[
            dict(SK_ID_PREV=21, SK_ID_CURR=1, NUM_INSTALMENT_NUMBER=1, DAYS_INSTALMENT=-30.0, AMT_INSTALMENT=10.0,
                 DAYS_ENTRY_PAYMENT=day, AMT_PAYMENT=paid) for day, paid in ((-31.0, 4.0), (-28.0, 4.0))] + [
            dict(SK_ID_PREV=21, SK_ID_CURR=1, NUM_INSTALMENT_NUMBER=2, DAYS_INSTALMENT=-1.0, AMT_INSTALMENT=10.0)])


def _values(df):
    return {(r.SK_ID_CURR, r.feature): r.value for r in df.collect()}


def test_enriched_loans(spark, base):
    got = {r.SK_ID_BUREAU: r.asDict() for r in bureau.bureau_loan_enrichment(spark, base).collect()}
    assert sorted(got) == [11, 12]
    assert "DAYS_CREDIT_ENDDATE" not in got[11]
    for loan, want in {
            11: dict(STATUS_C=1, STATUS_0=1, STATUS_1=None, MONTHS_COUNT=2, MONTHS_MIN=-2, MONTHS_MAX=-1,
                     CREDIT_ACTIVE_BINARY=0, DAYS_DIFF=60, DAYS_ENDDATE_DIFF=None, AMT_CREDIT_SUM_DEBT=0),
            12: dict(MONTHS_COUNT=None, CREDIT_ACTIVE_BINARY=1, DAYS_DIFF=0, DAYS_ENDDATE_DIFF=0,
                     BUREAU_LOAN_COUNT=2, BUREAU_LOAN_TYPES=1, AVERAGE_LOAN_TYPE=2.0,
                     ACTIVE_LOANS_PERCENTAGE_TEST=0.5, CREDIT_ENDDATE_PERCENTAGE=0.5,
                     DEBT_CREDIT_RATIO=500 / 3000, OVERDUE_DEBT_RATIO=0.1, AVG_CREDITDAYS_PROLONGED=0.5)}.items():
        assert {c: got[loan][c] for c in want} == want


def test_raw_loans_are_read_once(spark, base, monkeypatch):
    read, real = [], bureau.read_table
    monkeypatch.setattr(bureau, "read_table", lambda s, b, name, **kw: read.append(name) or real(s, b, name, **kw))
    for job in (bureau.bureau_loan_enrichment, profiles.bureau_profile):
        read.clear()
        plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
        assert read == ["bureau", "bureau_balance"] and "CREDIT_CURRENCY" in plan
        assert not [f for f in job(spark, base).inputFiles() if "/bureau.parquet/" in f]


def test_bureau_profile(spark, base):
    got = _values(profiles.bureau_profile(spark, base))
    want = dict(AMT_CREDIT_SUM=1500, CREDIT_ACTIVE_Closed=0.5, CREDIT_TYPE_Card=1, STATUS_C=1, MONTHS_COUNT=2,
                DAYS_DIFF=30, DEBT_CREDIT_RATIO=500 / 3000, buro_count=2, DAYS_ENDDATE_FACT=None)
    assert {f: got[1, f] for f in want} == want


def test_text_columns_and_balance_features(spark, base):
    listed = {(r.table_name, r.column_name): r.position for r in applications.categorical_columns(spark, base).collect()}
    assert listed["bureau_balance", "STATUS"] == 2 and ("bureau", "DAYS_CREDIT") not in listed
    got = {r.SK_ID_CURR: r for r in applicants.applicant_balance_features(spark, base).collect()}
    assert (got[1].pos_SK_DPD, got[1].pos_NUNIQUE_STATUS, got[1].pos_NUNIQUE_STATUS2) == (2, 2, 1)
    assert got[1].inst_AMT_PAYMENT_MEAN == 4 and got[2].pos_SK_DPD is None and got[1].card_SK_DPD is None


def test_late_payments(spark, base):
    got, = profiles.late_payment_profile(spark, base).collect()
    assert tuple(got) == (1, 2, 1, 1.0, 2.0, 2.0, 0.4)


def test_latest_application_features(spark, base):
    got = _values(applications.latest_application_features(spark, base))
    assert [got[i, "LAST_AMT_CREDIT"] for i in (1, 2, 3)] == [0, None, 2]
    assert [got[i, "LAST_NAME_CONTRACT_STATUS_Refused"] for i in (1, 2)] == [1, 0]
    narrow = _values(applications.application_features(spark, base))
    assert {k: got[k] for k in narrow} == narrow


def test_earlier_applications_as_sparse_text(spark, base, tmp_path):
    got = applications.previous_application_sparse_export(spark, base, str(tmp_path))
    lines = {r.SK_ID_PREV: r.line for r in got.collect()}
    run, = tmp_path.iterdir()
    index = {r.feature: r.idx for r in spark.read.parquet(f"{run}/features").collect()}
    assert lines[21].startswith("0\t0=-1.000000\t") and f"\t{index['AMT_CREDIT']}=1.500000\t" in lines[21]
    assert f"\t{index['AMT_CREDIT']}=" not in lines[22] and lines[24].startswith("0=-1.000000\t")
    assert [r.value for r in spark.read.text(f"{run}/train").collect()] == [lines[i] for i in (21, 22, 23)]
    assert [r.value for r in spark.read.text(f"{run}/test").collect()] == [lines[24]]


def test_outputs_of_two_folders_stay_apart(spark, base, tmp_path):
    from riskloom.session import output_dir
    from riskloom.sources.sinks import latest_version
    other = write_tables(spark, str(tmp_path), application_train=[dict(SK_ID_CURR=7, TARGET=0)])
    for folder in (base, other):
        applications.application_ingest(spark, folder)
    kept = [spark.read.parquet(latest_version(spark, output_dir(spark, f, "applicants"))) for f in (base, other)]
    assert [k.count() for k in kept] == [3, 1]


@pytest.mark.parametrize("job,batch", [
    (streaming.bureau_profile_stream, profiles.bureau_profile),
    (streaming.previous_application_profile_stream, profiles.previous_application_profile)])
def test_streamed_profiles_equal_batch(spark, odd, tmp_path, job, batch):
    want = batch(spark, odd).toPandas()
    assert_same_rows(job(spark, odd, str(tmp_path / "out")), want)


def test_late_payments_match_sql(spark, odd):
    from riskloom.plans import reference_sql
    assert_same_rows(profiles.late_payment_profile(spark, odd), duckdb_result(reference_sql("late_payment_profile"), odd))


def test_unfinished_batches_do_not_count(spark, tmp_path):
    from riskloom.streaming.sinks import current_rows
    for batch in (0, 1):
        rows = spark.range(2).withColumn("v", F.lit(batch))
        rows.write.parquet(str(tmp_path / "changes" / f"batch_id={batch}"))
    (tmp_path / "changes" / "batch_id=1" / "_SUCCESS").unlink()
    assert {r.v for r in current_rows(spark, str(tmp_path), ["id"]).collect()} == {0}
