"""Keeps the memory of Python workers bounded where rows hold whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows handed to Python at a time; texts may be thousands of times longer than usual values.
MOST_ROWS = 500


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``MOST_ROWS`` if there may be more."""
    if not 0 < int(spark.conf.get(_ROWS)) <= MOST_ROWS:
        spark.conf.set(_ROWS, str(MOST_ROWS))
