"""Streaming jobs: equal to the batch result whatever the batches, and resumable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom import streaming
from riskloom.plans import reference_sql
from riskloom.streaming import profiles as sp
from tests.oracle import assert_same_rows, duckdb_result

JOBS = {
    "installment_profile": (streaming.installment_profile_stream, "installment_profile"),
    "balance_history": (streaming.balance_history_stream, "balance_history_summary"),
    "pos_cash_profile": (streaming.pos_cash_profile_stream, "pos_cash_profile"),
    "credit_card_profile": (streaming.credit_card_profile_stream, "credit_card_profile"),
}
DEDUP_SQL = sp.DISTINCT_MONTHS_SQL


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_equals_batch_sql(spark, request, tmp_path, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, base, out=str(tmp_path / "out")), duckdb_result(reference_sql(sql), base))


def test_dedup_stream_equals_distinct_rows(spark, odd, tmp_path):
    got = streaming.bureau_balance_stream_dedup(spark, odd, out=str(tmp_path / "out"))
    assert_same_rows(got, duckdb_result(DEDUP_SQL, odd))


def _split(spark, base, table, folder, parts):
    """Write the table as ``parts`` files, copies of a row landing in different files."""
    rows = spark.read.parquet(f"{base}/{table}.parquet")
    tagged = rows.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = str(folder / f"{table}.parquet" / f"part-{i:03d}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, dst_dir, upto):
    """Make the first ``upto`` batch files visible in the stream folder."""
    os.makedirs(dst_dir, exist_ok=True)
    for i, p in enumerate(src_paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(dst_dir, f"batch{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


@pytest.mark.parametrize("table,start,current,sql", [
    ("installments_payments", sp.start_installment_profile,
     lambda spark, base, out: sp.installment_profile_current(spark, out), "installment_profile"),
    ("pos_cash_balance", lambda spark, base, out, **kw: sp.start_status_profile(
        spark, base, "pos_cash_balance", out, **kw),
     lambda spark, base, out: sp.status_profile_current(spark, out), "pos_cash_profile"),
    ("bureau_balance", sp.start_balance_history,
     lambda spark, base, out: sp.balance_history_current(spark, base, out), "balance_history_summary"),
])
def test_resume_across_batches(spark, odd, tmp_path, table, start, current, sql):
    parts = _split(spark, odd, table, tmp_path / "parts", 4)
    stream_base = tmp_path / "arriving"
    os.makedirs(stream_base)
    for other in ("bureau",):
        os.symlink(f"{odd}/{other}.parquet", stream_base / f"{other}.parquet")
    out = str(tmp_path / "out")
    _stage(parts, str(stream_base / f"{table}.parquet"), 2)
    sp.run_to_end(start(spark, str(stream_base), out, max_files_per_trigger=1))
    _stage(parts, str(stream_base / f"{table}.parquet"), 4)
    sp.run_to_end(start(spark, str(stream_base), out, max_files_per_trigger=1))
    # A third start with nothing new must not change the result.
    sp.run_to_end(start(spark, str(stream_base), out, max_files_per_trigger=1))
    batches = [d for d in os.listdir(f"{out}/changes") if d.startswith("batch_id=")]
    assert len(batches) >= 4
    assert_same_rows(current(spark, str(stream_base), out), duckdb_result(reference_sql(sql), odd))


def test_dedup_resume_emits_each_pair_once(spark, odd, tmp_path):
    parts = _split(spark, odd, "bureau_balance", tmp_path / "parts", 3)
    stream_base = tmp_path / "arriving"
    out = str(tmp_path / "out")
    _stage(parts, str(stream_base / "bureau_balance.parquet"), 1)
    sp.run_to_end(sp.start_bureau_balance_dedup(spark, str(stream_base), out, max_files_per_trigger=1))
    _stage(parts, str(stream_base / "bureau_balance.parquet"), 3)
    sp.run_to_end(sp.start_bureau_balance_dedup(spark, str(stream_base), out, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/rows").select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS")
    assert_same_rows(got, duckdb_result(DEDUP_SQL, odd))


def test_compaction_keeps_the_current_table(spark, odd, tmp_path):
    from riskloom.streaming.sinks import compact_changelog, latest_snapshot
    parts = _split(spark, odd, "installments_payments", tmp_path / "parts", 4)
    stream_base = tmp_path / "arriving"
    out = str(tmp_path / "out")
    _stage(parts, str(stream_base / "installments_payments.parquet"), 2)
    sp.run_to_end(sp.start_installment_profile(spark, str(stream_base), out, max_files_per_trigger=1))
    snapshot = compact_changelog(spark, out, ["SK_ID_CURR"])
    assert snapshot is not None and latest_snapshot(spark, out)[1] >= 1
    _stage(parts, str(stream_base / "installments_payments.parquet"), 4)
    sp.run_to_end(sp.start_installment_profile(spark, str(stream_base), out, max_files_per_trigger=1))
    want = duckdb_result(reference_sql("installment_profile"), odd)
    assert_same_rows(sp.installment_profile_current(spark, out), want)
    compact_changelog(spark, out, ["SK_ID_CURR"])
    assert_same_rows(sp.installment_profile_current(spark, out), want)
