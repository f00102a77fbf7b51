"""Exact duplicates by progressive refinement.

Texts are compared without white space. A first pass counts normalised
lengths, a second one counts (length, hash of the head) among the lengths
that occur more than once, and only texts still sharing both are hashed in
full. What the passes hand on is a bitmap of fixed size, so texts are never
shuffled; what is grouped in the end are the narrow rows of real candidates.

Null texts count as empty. Rows that repeat both id and text are one document
for ``copy_groups`` (each such row gets the same verdict); ``drop_copies``
keeps exactly one row of every group. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.groups import SPREAD, with_group_facts
from riskloom.llm.membership import DEFAULT_BITS, bitmap_pages, flag_members
from riskloom.session import ensure_checkpoint_dir

#: Code points of the normalised text that the second pass hashes.
HEAD = 64


def squeeze(text: Column) -> Column:
    """``text`` without the characters U+0020 and U+0009 to U+000D."""
    text = F.coalesce(text, F.lit(""))
    for blank in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _crowded(rows: DataFrame, keys: list[str], bits: int) -> DataFrame:
    """Bitmap of the key values that more than one row has."""
    several = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return bitmap_pages(several, [F.col(k) for k in keys], bits)


def copy_keys(rows: DataFrame, text: str = "_text", bits: int = DEFAULT_BITS) -> DataFrame:
    """Add ``_key``: the full hash where a copy may exist, null where none can."""
    rows = rows.withColumn("_plain", squeeze(F.col(text)))
    sized = rows.withColumn("_size", F.length("_plain"))
    by_size = flag_members(sized, [F.col("_size")], _crowded(sized.select("_size"), ["_size"], bits),
                           "_same_size", bits)
    headed = by_size.withColumn("_head", F.when(
        F.col("_same_size"), F.xxhash64(F.substring("_plain", 1, HEAD))))
    heads = headed.where("_same_size").select("_size", "_head")
    by_head = flag_members(headed, [F.col("_size"), F.col("_head")],
                           _crowded(heads, ["_size", "_head"], bits), "_same_head", bits)
    return (by_head.withColumn("_key", F.when(F.col("_same_size") & F.col("_same_head"),
                                              F.sha2("_plain", 256)))
                   .drop("_size", "_head", "_same_size", "_same_head"))


def _rank(id_: str) -> Column:
    return F.struct((-F.length(F.coalesce("_text", F.lit("")))).alias("size"), F.col(id_).alias("id"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    The row with the most code points in its original text stays, then the
    one with the smallest id. ``text_sha256`` is of the normalised text.
    """
    keyed = copy_keys(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")))
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = keyed.select(F.col("_id").alias(id_col), "_key", _rank("_id").alias("_rank"),
                          F.coalesce("_key", F.sha2("_plain", 256)).alias("text_sha256")).checkpoint()
    alone = narrow.where("_key is null").select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    many = with_group_facts(narrow.where("_key is not null"), ["_key"], {"_best": F.col("_rank")})
    keep = F.col("_best.id")
    return alone.unionByName(many.select(id_col, keep.alias("keep_id"), "group_size",
                                         F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns as they were."""
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
                         F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    keyed = copy_keys(packed)
    alone = keyed.where("_key is null").select("_row.*")
    many = keyed.where("_key is not null").select(
        "_row", "_key", _rank("_id").alias("_rank"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).alias("_part"))
    parts = many.groupBy("_key", "_part").agg(F.min_by("_row", "_rank").alias("_row"),
                                              F.min("_rank").alias("_rank"))
    kept = parts.groupBy("_key").agg(F.min_by("_row", "_rank").alias("_row"))
    return alone.unionByName(kept.select("_row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts in ``documents``."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
