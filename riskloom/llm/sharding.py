"""Weighted rendezvous sharding.

Every shard draws a score for every record key and the highest score wins.
The score depends on the key, the shard and its weight alone, so a further
shard takes records from the others but never moves one between them, and a
shard holds records in proportion to its weight.

A null key is a key like any other. Repeated keys share a shard, in which
every row has a slot of its own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The index of the shard that wins ``key``; ``weights[i]`` is shard i's share."""
    def score(shard: int, weight: float) -> Column:
        # The hash, as a fraction strictly between 0 and 1.
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(share)).alias("score"), F.lit(shard).alias("shard"))
    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_in_shards(rows: DataFrame) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    Rows are numbered inside the part of a shard that each input partition
    holds, and the parts are laid end to end, so no task sees a whole shard.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tagged = (rows.withColumn("_part", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    sizes = tagged.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return (tagged.withColumn("_place", place).join(starts, ["shard", "_part"])
                  .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
                  .drop("_part", "_row", "_start", "_place"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (with ``shard``) as one Parquet folder per shard."""
    rows.write.partitionBy("shard").mode("errorifexists").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard, slot and size of every document, and its shard were there one more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return number_in_shards(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                           "grown_shard")
