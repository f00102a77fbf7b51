"""Ranks all documents of a corpus for many queries at once by the words they share.

A word weighs the more the fewer documents have it, and counts for more the
more often it stands in a document and the shorter that is.

1. One pass over the texts keeps, for every document, its length and the terms
   that any query asks for. The numbers of documents that hold each term are
   counted over all documents.
2. Each task then ranks its documents, a batch at a time. A query's documents
   are grouped by the bitmap of the terms they hold. The best any document of
   the batch gets from each term bounds what a group can score, so groups are
   scored from the highest bound down, until the next bound is below what the
   query's best documents so far have. Each task hands on only its best.

Queries are held by every task in parts of about ``PART_WORDS`` words; more of
them take several passes. Sharing no term gives no rank, equal scores rank by
ascending id. Null and empty texts have no terms and don't count as documents.
Rows that share a query id are one query, repeated documents rank one by one.
Terms are told apart by 64-bit hashes. No queries or documents give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import bound_batches
from riskloom.llm.words import Words, blocks, stretches, word_bytes
from riskloom.sources.sinks import stored

BEST = 10
PART_WORDS = 2_000_000
#: Tasks whose best documents meet before all of a query do.
SPREAD = 64
#: Terms are runs of 0-9, letters and all characters beyond ASCII.
_TERM_BYTES = word_bytes(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))


@dataclass
class Queries:
    """Hashes of all terms, sorted, and the places of each query's terms among them."""
    names: list[str | None]
    terms: np.ndarray
    wanted: list[np.ndarray]


def read_queries(rows: list[tuple[str | None, bytes]]) -> Queries:
    """The distinct terms of every query; rows with the same name are one."""
    by_name: dict[str | None, list[np.ndarray]] = {}
    for name, text in rows:
        by_name.setdefault(name, []).append(Words([text], _TERM_BYTES).hashes)
    hashes = [np.unique(np.concatenate(own)) for own in by_name.values()]
    terms = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *hashes]))
    return Queries(list(by_name), terms, [np.searchsorted(terms, own) for own in hashes])


def count_terms(texts: list[bytes | None], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and for the known ``terms`` in them: the text, the term and how often it occurs."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in stretches(text or b"", _TERM_BYTES)]
    sizes = np.zeros(len(texts), dtype=np.int64)
    keys, counts, at = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], 0
    for block in blocks(piece for _, piece in pieces):
        words = Words(block, _TERM_BYTES)
        owners = np.array([i for i, _ in pieces[at:at + len(block)]], dtype=np.int64)
        at += len(block)
        np.add.at(sizes, owners, np.diff(words.first))
        place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[place] == words.hashes
        found, n = np.unique((np.repeat(owners, np.diff(words.first)) * len(terms) + place)[known], return_counts=True)
        keys.append(found)
        counts.append(n)
    # A long text has its terms in several pieces.
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), dtype=np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return sizes, found // len(terms), found % len(terms), total


def _term_counter(shared):
    @F.arrow_udf("struct<n long, terms array<int>, counts array<int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = shared.value.terms
        for texts in batches:
            sizes, owners, found, counts = count_terms(texts.to_pylist(), terms)
            bounds = pa.array(np.searchsorted(owners, np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(a.astype(np.int32))) for a in (found, counts)]
            yield pa.StructArray.from_arrays([pa.array(sizes), *lists], ["n", "terms", "counts"])
    return count


@dataclass
class Weights:
    """What the whole corpus tells: documents with terms, all their terms, and the weight of each term."""
    documents: int
    words: int
    weights: np.ndarray

    @staticmethod
    def of(documents: int, words: int, holders: np.ndarray) -> Weights:
        """``holders`` tells for each term how many documents have it."""
        return Weights(documents, words, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                                   for n in holders.tolist()], dtype=np.int64))

    def gains(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of so many words in which it occurs so often."""
        length = 10 + (90 * sizes * self.documents) // self.words
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length))


class Ranking:
    """The best documents of one query so far."""

    def __init__(self):
        self.best: list[tuple] = []
        self.least = 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        near = np.flatnonzero(scores >= self.least)
        if len(near) > BEST:
            near = near[scores[near] >= np.partition(scores[near], -BEST)[-BEST]]
        self.best += [(-int(scores[i]), ids[i] is not None, ids[i]) for i in near.tolist()]
        self.best = sorted(self.best, key=lambda b: b if b[1] else b[:2])[:BEST]
        if len(self.best) == BEST:
            self.least = -self.best[-1][0]


def rank_batch(ids: list, documents: np.ndarray, gains: np.ndarray, first: np.ndarray, most: np.ndarray,
               wanted: np.ndarray, ranking: Ranking) -> None:
    """Adds a batch of documents to the ``ranking`` of the query that asks for the terms ``wanted``.

    The terms lie one after the other: term t is in ``documents[first[t]:first[t + 1]]``,
    to which it adds ``gains``, at ``most`` of t.
    """
    wanted = wanted[first[wanted + 1] > first[wanted]]
    if most[wanted].sum() < ranking.least:
        return
    holders = np.concatenate([documents[first[t]:first[t + 1]] for t in wanted.tolist()])
    terms = np.repeat(np.arange(len(wanted)), first[wanted + 1] - first[wanted])
    held = np.zeros((len(ids), -(-len(wanted) // 8) * 8), dtype=bool)
    held[holders, terms] = True
    masks = np.packbits(held, axis=1)
    masks, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
    bounds = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1)[:, :len(wanted)] @ most[wanted]
    order = np.argsort(-bounds)
    gained = np.concatenate([gains[first[t]:first[t + 1]] for t in wanted.tolist()])
    scores = None
    at, step = 0, 16
    while at < len(order) and bounds[order[at]] >= ranking.least:
        chosen = np.zeros(len(masks), dtype=bool)
        chosen[order[at:at + step]] = True
        scored = chosen[group]
        own = scored[holders]
        scores = np.zeros(len(ids), dtype=np.int64)
        np.add.at(scores, holders[own], gained[own])
        ranking.add(scores, ids)
        at, step = at + step, 2 * step


def _ranker(shared, weights: Weights):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        rankings = [Ranking() for _ in queries.names]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            ids = batch.column("id").to_pylist()
            lists = batch.column("terms")
            documents = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            terms = lists.flatten().to_numpy().astype(np.int64)
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            gains = weights.gains(terms, counts, batch.column("n").to_numpy()[documents])
            order = np.argsort(terms, kind="stable")
            documents, gains, terms = documents[order], gains[order], terms[order]
            first = np.searchsorted(terms, np.arange(len(queries.terms) + 1))
            most = np.zeros(len(queries.terms), dtype=np.int64)
            np.maximum.at(most, terms, gains)
            for wanted, ranking in zip(queries.wanted, rankings):
                rank_batch(ids, documents, gains, first, most, wanted, ranking)
        found = [(name, id_, -score) for name, ranking in zip(queries.names, rankings) for score, _, id_ in ranking.best]
        if found:
            names, ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(ids, id_type), pa.array(scores, pa.int64())],
                                             ["query", "id", "score"])
    return rank


def _best(found: DataFrame) -> DataFrame:
    """The best documents of each query with their ``rank``."""
    order = [F.col("score").desc(), F.col("id").asc()]
    found = found.withColumn("_task", F.pmod(F.spark_partition_id(), F.lit(SPREAD)))
    for keys in (["query", "_task"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= BEST)
    return found.select("query", "rank", "id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_col, rank, id_col, score``: the ``BEST`` documents for every query, the highest score first."""
    spark = docs.sparkSession
    bound_batches(spark)
    rows = queries.select(F.col(query_col).cast("string").alias("query"), F.col(query_text_col).cast("binary").alias("text")) \
                  .where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PART_WORDS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = []
    for k in range(parts):
        own = read_queries([(r["query"], bytes(r["text"])) for r in rows.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == k).collect()])
        if not len(own.terms):
            continue
        shared = spark.sparkContext.broadcast(own)
        index = stored(texts.select("id", _term_counter(shared)(F.col("text")).alias("_t")).select("id", "_t.*"))
        documents, words = index.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        holders = np.zeros(len(own.terms), dtype=np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = n
        found.append(index.where(F.size("terms") > 0).mapInArrow(
            _ranker(shared, Weights.of(documents, words or 0, holders)),
            T.StructType([T.StructField("query", T.StringType()), index.schema["id"], T.StructField("score", T.LongType())])))
    none = texts.select(F.lit(None).cast("string").alias("query"), "id", F.lit(0).cast("long").alias("score")).where(F.lit(False))
    for part in found:
        none = none.unionByName(part)
    return _best(none).select(F.col("query").cast(queries.schema[query_col].dataType).alias(query_col), "rank",
                              F.col("id").alias(id_col), "score")


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each item of ``benchmark`` best."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
