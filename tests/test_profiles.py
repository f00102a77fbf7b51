"""History profiles against their DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators.encode import apply_codes, fit_codes
from riskloom.plans import profiles, reference_sql
from tests.oracle import assert_same_rows, duckdb_result

JOBS = {
    "previous_application_profile": profiles.previous_application_profile,
    "bureau_raw_profile": profiles.bureau_raw_profile,
    "pos_cash_profile": profiles.pos_cash_profile,
    "credit_card_profile": profiles.credit_card_profile,
    "installment_profile": profiles.installment_profile,
    "status_value_counts": profiles.status_value_counts,
    "contract_status_codes": profiles.contract_status_codes,
    "previous_application_one_hot": profiles.previous_application_one_hot,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), duckdb_result(reference_sql(name), base))


def test_label_codes_sort_by_code_point(spark):
    df = spark.createDataFrame([("Signed",), ("Active",), ("XNA",), (None,)], "s string")
    codes = fit_codes(df, "s")
    assert codes == {"Active": 0, "Signed": 1, "XNA": 2, "nan": 3}
    got = [r[0] for r in df.select(apply_codes("s", codes)).collect()]
    assert got == [1, 0, 2, 3]


def test_bureau_profile_shares_and_constants(spark, sf001):
    prof = profiles.bureau_profile(spark, sf001)
    assert prof.groupBy("SK_ID_CURR", "feature").count().where("count > 1").count() == 0
    wide = prof.groupBy("SK_ID_CURR").pivot("feature", ["buro_count", "BUREAU_LOAN_COUNT"]).agg(
        F.first("value"))
    assert wide.where(F.col("buro_count") != F.col("BUREAU_LOAN_COUNT")).count() == 0
    shares = (prof.where(F.col("feature").startswith("CREDIT_CURRENCY_"))
                  .groupBy("SK_ID_CURR").agg(F.sum("value").alias("s")))
    assert shares.where((F.col("s") > 1 + 1e-9)).count() == 0


def test_records_of_a_contract_meet_before_they_are_aggregated(spark, sf001, monkeypatch):
    """Else each partition holds a partial result of nearly every applicant, and more partitions shuffle more."""
    def parts(rows, *_):
        return rows.groupBy("SK_ID_PREV").agg(F.collect_set("_part").alias("parts"))
    monkeypatch.setattr(profiles, "payment_profile", lambda rows: parts(rows.withColumn("_part", F.spark_partition_id())))
    monkeypatch.setattr(profiles, "status_profile", lambda rows, *_: parts(rows.withColumn("_part", F.spark_partition_id())))
    for job in (profiles.installment_profile, profiles.pos_cash_profile, profiles.credit_card_profile):
        found = [r.parts for r in job(spark, sf001).collect()]
        assert {len(p) for p in found} == {1} and len({p[0] for p in found}) > 1
