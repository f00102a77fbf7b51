"""File-stream readers for the credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.sinks import is_directory
from riskloom.sources.tables import conform, table_path


def table_stream(spark: SparkSession, base: str, name: str, *,
                 max_files_per_trigger: int | None = None,
                 file_schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` of folder ``base`` as a stream of its Parquet files.

    A table stored as a folder is streamed as that folder: every new part
    file is new input. A table stored as one file is streamed from its
    parent folder, filtered to that file name. The file schema is taken
    from the files already present unless given; columns are then cast to
    the table's declared schema.
    """
    path = table_path(base, name)
    if file_schema is None:
        file_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        raw = reader.parquet(path)
    else:
        folder, file_name = path.rsplit("/", 1)
        raw = reader.option("pathGlobFilter", file_name).parquet(folder)
    return conform(raw, name)
