"""Rendezvous sharding: balance, stability and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from riskloom.llm import sharding


def _placed(df, weights):
    return df.withColumn("shard", sharding.rendezvous_shard(F.col("key"), weights))


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    before = {r["key"]: r["shard"] for r in _placed(keys, [1.0] * 6).collect()}
    after = {r["key"]: r["shard"] for r in _placed(keys, [1.0] * 7).collect()}
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {6}
    assert abs(len(moved) / 20000 - 1 / 7) < 0.01


def test_shards_fill_by_weight(spark):
    keys = spark.range(30000).withColumnRenamed("id", "key")
    held = Counter(r["shard"] for r in _placed(keys, [1.0, 2.0, 3.0]).collect())
    for shard, share in ((0, 1 / 6), (1, 2 / 6), (2, 3 / 6)):
        assert abs(held[shard] / 30000 - share) < 0.015


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = [(None,)] * 40 + [(7,)] * 300 + [(i,) for i in range(300)]
    df = spark.createDataFrame(rows, "key long").repartition(7)
    slots = defaultdict(list)
    for r in sharding.number_in_shards(_placed(df, [1.0] * 5)).collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "key long")
    assert sharding.number_in_shards(_placed(empty, [1.0] * 3)).count() == 0


def test_write_shards_makes_a_folder_per_shard(spark, tmp_path):
    df = _placed(spark.range(100).withColumnRenamed("id", "key"), [1.0] * 3)
    sharding.write_shards(df, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
    assert {p.name for p in (tmp_path / "out").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}


def test_sizes_checksums_and_shards_of_whole_texts(spark, tmp_path):
    texts = ["", "a", "é😀", "long " * 50_000, None]
    rows = [(i, texts[i % 5]) for i in range(60)] + [(None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in sharding.shard_documents(spark, str(tmp_path), shards=3).collect()}
    assert len(got) == len(rows)
    for id_, text in rows:
        data = (text or "").encode()
        assert (got[id_].size, got[id_].text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert got[id_].grown_shard in (got[id_].shard, 3)
