"""Readers for the credit tables.

Every reader takes the folder that holds the tables as an argument, applies
the declared schema and, where asked, turns raw missing-value tokens in text
columns into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import named, null_missing_tokens
from riskloom.sources.csv_records import read_csv_records
from riskloom.sources.schemas import SCHEMAS

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def table_path(base: str, name: str, file_format: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{file_format}"


def table_format(spark: SparkSession, base: str, name: str) -> str:
    """``parquet`` when the folder holds ``<name>.parquet``, else ``csv`` if it holds ``<name>.csv``."""
    from riskloom.sources.sinks import path_exists
    if path_exists(spark, table_path(base, name)):
        return "parquet"
    if path_exists(spark, table_path(base, name, "csv")):
        return "csv"
    return "parquet"


def read_table(spark: SparkSession, base: str, name: str, *,
               missing_tokens: bool = False) -> DataFrame:
    """Read one credit table: declared columns with their types, others as they are.

    Parquet files are read with their own schema and cast to the declared
    one. A table kept as CSV (``<name>.csv``, with a header row) is read
    with every field as text: missing-value tokens become null in every
    column, then values are cast to the declared types, so ``NA`` in a
    numeric column is missing rather than an error. With ``missing_tokens``
    the tokens are also nulled in the text columns of a Parquet table.
    """
    if table_format(spark, base, name) == "csv":
        raw = read_csv_records(spark, table_path(base, name, "csv"))
        return conform(raw, name, missing_tokens=True, from_text=True)
    return conform(spark.read.parquet(table_path(base, name)), name, missing_tokens=missing_tokens)


def _numbers_in_text(df: DataFrame, names: list[str]) -> set[str]:
    """Those of the text columns ``names`` in which every value that isn't missing is a number."""
    if not names:
        return set()
    others = [F.count_if(~null_missing_tokens(F.trim(named(c))).rlike(_NUMBER)).alias(f"_{i}") for i, c in enumerate(names)]
    counts = df.agg(*others).first()
    return {c for i, c in enumerate(names) if counts[i] == 0}


def conform(df: DataFrame, name: str, *, missing_tokens: bool = False,
            from_text: bool = False) -> DataFrame:
    """A batch or streaming read of table ``name`` with the declared types.

    Columns keep their order. Those beyond the declared schema stay, with the
    type they were read with; true and false count as 1 and 0. ``from_text``
    marks a read whose every column is text (a CSV file): tokens are nulled
    before the cast in every column, and an undeclared column is a number if
    all its values are.
    """
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    absent = [c for c in declared if c not in df.columns]
    if absent:
        raise ValueError(f"table {name} lacks the columns {', '.join(absent)}")
    numbers = _numbers_in_text(df, [c for c in df.columns if c not in declared]) if from_text else set()
    cols = []
    for field in df.schema.fields:
        kind = declared.get(field.name, field.dataType)
        if field.name in numbers:
            kind = T.DoubleType()
        elif field.name not in declared and isinstance(kind, T.BooleanType):
            kind = T.IntegerType()
        c = named(field.name)
        text = isinstance(kind, T.StringType)
        if from_text and not text:
            c = null_missing_tokens(c)
        if field.dataType != kind:
            c = c.cast(kind)
        if missing_tokens and text:
            c = null_missing_tokens(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_applications(spark: SparkSession, base: str, *, missing_tokens: bool = True) -> DataFrame:
    """Both application tables as one applicant table with a ``split`` tag.

    Test rows get a null ``TARGET``; the columns follow the training table,
    and a column that only one of the tables has is null in the other.
    """
    train = read_table(spark, base, "application_train", missing_tokens=missing_tokens)
    test = read_table(spark, base, "application_test", missing_tokens=missing_tokens)
    train = train.withColumn("split", F.lit("train"))
    test = test.withColumn("TARGET", F.lit(None).cast("int")).withColumn("split", F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def string_columns(schema: T.StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(schema: T.StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
