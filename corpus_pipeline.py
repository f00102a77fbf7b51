"""Prepares ``documents`` for training in five stages.

Each stage works on all that the one before it kept: texts without a
recognisable language go, then exact copies, near copies and documents that
hold benchmark passages; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, exact_dedup, jaccard_join, language_id
from riskloom.session import fresh_dir


def keep_recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; an error if there are texts but no labels to learn from."""
    model = language_id.learn_from_documents(docs)
    if not model.langs and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no language can be recognised: no document outside the held-out third has both a text and a lang")
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
                        language_id.identify(spark, model, F.col("text")).alias("_found"))
    return found.where(F.col("_found.lang") != language_id.UNKNOWN).select("_row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All columns and the token ids of the text."""
    return docs.select("*", bpe.encode_column(spark, bpe.load_vocabulary(), F.col("text")).alias("token_ids"))


STAGES = [("language ID", keep_recognised), ("exact dedup", drop_exact_copies), ("near dedup", drop_near_copies),
          ("decontamination", drop_contaminated), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each writes its result for the next to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
