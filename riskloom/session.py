"""Session helpers: shared work folders and sensible defaults."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "riskloom.work.dir"


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    Adaptive execution is on so that joins pick broadcast or sort-merge at
    run time, small shuffle partitions are coalesced and skewed join
    partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) so
    that every executor can reach it. Only a local session gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the shared work root.

    The root is ``riskloom.work.dir`` when set, else ``riskloom-work`` inside
    the configured checkpoint folder, so a restarted application finds the
    tables an earlier one finished.
    """
    root = spark.conf.get(WORK_CONF, None)
    if not root:
        configured = (spark.conf.get(CHECKPOINT_CONF, None)
                      or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None))
        if not configured:
            # The checkpoint folder Spark uses is a per-application subfolder.
            configured = ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
        root = configured.rstrip("/") + "/riskloom-work"
        spark.conf.set(WORK_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never-used output folder under the work root."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def folder_key(base: str) -> str:
    """A short stable key for an input folder, naming the tables kept for it."""
    return hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:16]


def output_dir(spark: SparkSession, base: str, *parts: str) -> str:
    """A job's output folder for the tables in ``base``; other input folders have others."""
    return work_dir(spark, *parts, folder_key(base))
