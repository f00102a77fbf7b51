"""Result tables of the streaming jobs.

An aggregating job runs in update mode: every micro-batch emits the new
value of each key it changed. The changelog sink writes those rows to a
folder of their own, ``batch_id=<n>``, so the write costs what the batch
changed rather than the whole table, and a batch that is replayed after a
failure overwrites its own folder instead of adding rows. The current
table is the row of the latest batch for every key; ``compact_changelog``
folds finished batches into a snapshot so reads skip the folders it covers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import named
from riskloom.sources.sinks import finished, list_children

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless configured.

    Deduplication state holds every key ever seen, which outgrows executor
    memory with the default in-memory provider.
    """
    if not spark.conf.get(STATE_STORE_CONF, None) or \
            spark.conf.get(STATE_STORE_CONF).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def start_update_stream(updates: DataFrame, out: str, *, trigger: dict | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate into the changelog under ``out``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the
    default processes what has arrived and stops.
    """
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(f"{out}/changes"))
              .option("checkpointLocation", f"{out}/checkpoint")
              .trigger(**(trigger or {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _finished_batches_upto(spark: SparkSession, out: str, after: int = -1) -> int | None:
    """The highest batch id up to which every batch folder later than ``after`` is complete."""
    ids = sorted(int(n.split("=", 1)[1]) for n in list_children(spark, f"{out}/changes")
                 if n.startswith("batch_id="))
    upto = after if after >= 0 else None
    for i in ids:
        if i <= after:
            continue
        if not finished(spark, f"{out}/changes/batch_id={i}"):
            break
        upto = i
    return upto


def latest_snapshot(spark: SparkSession, out: str) -> tuple[str, int] | None:
    """The newest finished snapshot folder and the batch id it covers."""
    best = None
    for name in list_children(spark, f"{out}/snapshots"):
        if not name.startswith("upto="):
            continue
        path = f"{out}/snapshots/{name}"
        upto = int(name[len("upto="):].split("-", 1)[0])
        if finished(spark, path) and (best is None or upto > best[1]):
            best = (path, upto)
    return best


def current_rows(spark: SparkSession, out: str, keys: list[str],
                 upto: int | None = None) -> DataFrame:
    """The latest row of every key: the newest snapshot plus the finished batches after it.

    A batch that is still being written, or written again, doesn't count yet.
    With ``upto`` only the batches up to that id count.
    """
    snapshot = latest_snapshot(spark, out)
    if snapshot is not None and upto is not None and snapshot[1] > upto:
        snapshot = None
    done = _finished_batches_upto(spark, out, snapshot[1] if snapshot else -1)
    last = -1 if done is None else done if upto is None else min(done, upto)
    log = spark.read.parquet(f"{out}/changes").where(F.col("batch_id") <= F.lit(last))
    if snapshot is not None:
        path, covered = snapshot
        batch_type = log.schema["batch_id"].dataType
        log = (log.where(F.col("batch_id") > F.lit(covered))
                  .unionByName(spark.read.parquet(path)
                               .withColumn("batch_id", F.lit(covered).cast(batch_type))))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*map(named, keys)).agg(
        F.max_by(F.struct(*map(named, values)), F.col("batch_id")).alias("_row"))
    return latest.select(*map(named, keys), "_row.*")


def compact_changelog(spark: SparkSession, out: str, keys: list[str]) -> str | None:
    """Fold every finished batch into a new snapshot; return its folder.

    Readers then skip the batch folders the snapshot covers, so reading the
    current table no longer grows with the stream's age. The snapshot is a
    new folder of its own and nothing is deleted; it stops at the first
    batch that is still being written, so it is safe while the stream runs.
    """
    upto = _finished_batches_upto(spark, out)
    if upto is None:
        return None
    snapshot = latest_snapshot(spark, out)
    if snapshot is not None and snapshot[1] >= upto:
        return snapshot[0]
    rows = current_rows(spark, out, keys, upto)
    path = f"{out}/snapshots/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    return path


def start_append_stream(rows: DataFrame, out: str, *, trigger: dict | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Append new rows to a Parquet table with Spark's exactly-once file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out}/rows")
              .option("checkpointLocation", f"{out}/checkpoint")
              .trigger(**(trigger or {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
