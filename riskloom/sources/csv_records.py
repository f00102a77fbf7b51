"""Reads CSV files whose quoted values may hold line breaks, many tasks to a file.

Spark splits a text file at any line break and can't tell from a stretch of it
whether that lies inside a quoted value. The number of quotes before it tells:
it is odd inside a value. One pass therefore counts the quotes of each stretch,
a running sum over the stretches of a file (one small row each) tells how each
begins, and a second pass cuts the stretches into records. A record that goes on
in later stretches is put together from its pieces.
"""

from __future__ import annotations

import csv as python_csv
from collections.abc import Iterator
from io import BytesIO
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import ensure_checkpoint_dir

_STRETCH = ["file", "stretch"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """The rows of each stretch in batches, with whether a new stretch begins."""
    last = None
    for batch in batches:
        keys = [batch.column(c).to_numpy() for c in _STRETCH]
        cuts = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
        for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > first:
                key = (keys[0][first], keys[1][first])
                yield batch.slice(first, end - first), key != last
                last = key


def _inside_after(lines: pa.Array, inside: int) -> np.ndarray:
    """For each line, 1 if a quoted value is open where it ends."""
    return (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))) % 2


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch: whether its quotes are odd, and whether any of its lines ends after an odd number of them."""
    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file": key[0], "stretch": key[1], "odd": inside, "odd_end": odd_end}])
    key = None
    for run, new in _runs(batches):
        if new:
            if key:
                yield told()
            key, inside, odd_end = [run.column(c)[0].as_py() for c in _STRETCH], 0, False
        after = _inside_after(run.column("line"), inside)
        inside = int(after[-1])
        odd_end = odd_end or bool(after.any())
    if key:
        yield told()


def _parse(text: bytes, columns: list[str]) -> list[pa.RecordBatch]:
    """The fields of whole records; missing last fields are null, too many are an error."""
    short: list[str] = []

    def uneven(row: csv.InvalidRow) -> str:
        if row.actual_columns > row.expected_columns:
            return "error"
        short.append(row.text.rstrip("\r\n"))
        return "skip"

    def read(data: bytes, names: list[str]) -> pa.Table:
        return csv.read_csv(
            BytesIO(data), csv.ReadOptions(use_threads=False, column_names=names, block_size=max(len(data) + 1, 1 << 16)),
            csv.ParseOptions(newlines_in_values=True, invalid_row_handler=uneven),
            csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), strings_can_be_null=False))
    if not text.strip():
        return []
    tables = [read(text, columns)]
    for line in short:
        fields = next(python_csv.reader([line + "\n"]))
        tables.append(pa.table({c: pa.array([v], pa.string()) for c, v in zip_longest(columns, fields)}))
    return pa.concat_tables(tables).combine_chunks().to_batches()


def _cutter(columns: list[str], pieces: bool):
    """The whole records of each stretch, parsed; or only the ``pieces`` of records that cross its borders."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(lines: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"file": key[0], "owner": owner, "stretch": key[1], "piece": b"\n".join(lines)}])
        key, open_ = None, []
        for run, new in _runs(batches):
            if new:
                if open_ and pieces:
                    yield piece(open_)
                key, open_ = [run.column(c)[0].as_py() for c in _STRETCH], []
                inside = run.column("inside")[0].as_py()
                # The first lines end a record of an earlier stretch, or are the header.
                foreign = inside == 1 or key[1] == 0
                owner = run.column("owner")[0].as_py() if foreign else key[1]
            lines = run.column("line").to_pylist()
            after = _inside_after(run.column("line"), inside)
            inside = int(after[-1])
            ends = np.flatnonzero(after == 0) + 1
            at = 0
            if foreign and len(ends):
                at = int(ends[0])
                if pieces and key[1] > 0:
                    yield piece(open_ + lines[:at])
                open_, foreign, owner = [], False, key[1]
            whole = int(ends[-1]) if len(ends) else 0
            if whole > at:
                if not pieces:
                    yield from _parse(b"\n".join(open_ + lines[at:whole]), columns)
                open_, at = [], whole
            open_ += lines[at:]
        if open_ and pieces:
            yield piece(open_)
    return cut


def _line_parser(columns: list[str]):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.column("record").to_pylist():
                yield from _parse(record, columns)
    return parse


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV file or folder at ``path``, every field as text as it was written.

    The first record of each file names the columns. Fields may be quoted, with
    quotes inside doubled; a backslash is an ordinary character. An empty field
    is an empty text, a field that a record lacks is null, blank lines are
    skipped, and a record with more fields than the header is an error.
    """
    ensure_checkpoint_dir(spark)
    header = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    columns = header.columns
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("stretch"),
        F.col("value").cast("binary").alias("line"))
    counted = lines.mapInArrow(_count_quotes, "file long, stretch long, odd long, odd_end boolean")
    before = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2
    begins = counted.withColumn("inside", inside).withColumn("_starts", (F.col("inside") == 0) | F.col("odd_end"))
    begins = begins.select(*_STRETCH, "inside", F.coalesce(F.last(F.when(F.col("_starts"), F.col("stretch")), ignorenulls=True).over(before),
                                                           F.lit(0)).alias("owner")).checkpoint()
    # One row of four numbers for each stretch, which are of spark.sql.files.maxPartitionBytes.
    placed = lines.join(F.broadcast(begins), _STRETCH)
    fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(columns))])
    names = fields.names
    records = placed.mapInArrow(_cutter(names, False), fields)
    if not begins.where("inside = 1").isEmpty():
        pieces = placed.mapInArrow(_cutter(names, True), "file long, owner long, stretch long, piece binary")
        joined = pieces.groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("stretch", "piece"))).alias("_p"))
        text = F.array_join(F.transform("_p", lambda p: p["piece"].cast("string")), "\n")
        records = records.unionByName(joined.select(text.cast("binary").alias("record")).mapInArrow(_line_parser(names), fields))
    return records.toDF(*columns)
