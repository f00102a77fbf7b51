"""The month panel, the training set of earlier contracts and level rates, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.oracle import assert_same_rows, duckdb_result
from riskloom.functions.columns import MISSING_TOKENS
from riskloom.plans import reference_sql, sequences, target_rates


@pytest.mark.parametrize("job", [sequences.applicant_month_panel, sequences.earlier_contract_training_set])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, job, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_result(reference_sql(job.__name__), base))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_level_rates(spark, request, folder):
    base = request.getfixturevalue(folder)
    train, test = (spark.read.parquet(f"{base}/application_{s}.parquet") for s in ("train", "test"))
    columns = [f.name for f in train.schema if f.dataType.typeName() == "string"]
    train, test = train.collect(), test.collect()
    want = {}
    for column in columns:
        def level(row):
            return None if row[column] in MISSING_TOKENS else row[column]
        labels = defaultdict(list)
        for row in train:
            labels[level(row)].append((row.SK_ID_CURR % 5, row.TARGET))
        everyone = [pair for own in labels.values() for pair in own]
        for split, rows in (("train", train), ("test", test)):
            for row in rows:
                fold = row.SK_ID_CURR % 5 if split == "train" else None
                same = [t for f, t in labels.get(level(row), []) if f != fold]
                rest = same or [t for f, t in everyone if f != fold]
                want[row.SK_ID_CURR, split, column] = (len(same), sum(rest) / len(rest) if rest else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in target_rates.out_of_fold_level_rates(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_monthly_records_stay_dealt_over_all_partitions(spark):
    months = spark.range(400).selectExpr("id % 100 as loan", "id % 2 as month")
    rows = sequences._dealt(months, "loan").distinct()
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 100
