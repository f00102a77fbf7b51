"""Output folders and writers.

Jobs never delete or overwrite earlier output. A rerunnable output lives in a
base folder; every run writes a new version folder ``run-<UTC stamp>-<id>``
inside it and the newest version that finished (has ``_SUCCESS``) is the
current one. A restarted run therefore either sees a finished version or
writes a fresh one, and readers never see a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import fresh_dir

_VERSION_PREFIX = "run-"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


DONE_PART = "_done"


def finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write.

    A single table is complete when Spark left ``_SUCCESS`` in it; an output
    made of several parts is complete once its ``_done`` part was written,
    which happens last.
    """
    path = path.rstrip("/")
    return (path_exists(spark, path + "/_SUCCESS")
            or path_exists(spark, f"{path}/{DONE_PART}/_SUCCESS"))


def mark_done(spark: SparkSession, path: str) -> None:
    """Mark a several-part output folder as complete (write its last part)."""
    spark.createDataFrame([(utc_stamp(),)], "finished_at string").write \
         .mode("errorifexists").parquet(f"{path.rstrip('/')}/{DONE_PART}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def utc_stamp(now: _dt.datetime | None = None) -> str:
    """A sortable UTC time stamp to the second, e.g. ``20270110T142233Z``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%SZ")


def new_version(base: str) -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return (f"{base.rstrip('/')}/{_VERSION_PREFIX}{now.strftime('%Y%m%dT%H%M%S%fZ')}"
            f"-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest finished version folder under ``base``, if any."""
    names = [n for n in list_children(spark, base) if n.startswith(_VERSION_PREFIX)]
    for name in reversed(names):
        path = f"{base.rstrip('/')}/{name}"
        if finished(spark, path):
            return path
    return None


def write_parquet_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version of the table at ``base``; return its path."""
    path = new_version(base)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_version(spark, base)
    return spark.read.parquet(path) if path else None


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text, one line per row.

    The row order of ``lines`` is kept: part files follow the partitions of
    a sorted DataFrame, so reading them in name order gives the rows in order.
    """
    lines.write.mode("errorifexists").text(path)


def write_feature_names(spark: SparkSession, features: list[str], path: str) -> None:
    """Write the names that define the indices of an export: ``idx, feature``."""
    spark.createDataFrame(list(enumerate(features)), "idx int, feature string").coalesce(1).write.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, for plans that read it several times."""
    path = fresh_dir(df.sparkSession, "stages")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A digest of the name, length and modification time of every input file.

    Used to name reusable intermediate tables: a changed input gets a new
    name instead of reusing a stale result. Spark lists the files; their
    content isn't read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sorted(paths))
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{salt}:{count}:{digest}".encode("utf-8")).hexdigest()[:16]
