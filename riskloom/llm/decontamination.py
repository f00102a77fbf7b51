"""Finds benchmark passages in training text and takes them out.

The windows of all benchmark items (``WINDOW`` consecutive words; a shorter
item is one window) form a hash set that every task holds. Texts are scanned
window by window, hits are verified word by word, and the words of verified
hits are marked.

The set is broadcast in parts of at most ``PART_WORDS`` words; a larger
benchmark takes several scans, each adding to the hits of the one before.
Null and empty texts have no words and are clean; null items have no windows.
Repeated rows are scanned each on its own. Empty tables give empty results,
and an empty benchmark finds every document clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import bound_batches
from riskloom.llm.words import Words, blocks, chain, word_bytes
from riskloom.session import ensure_checkpoint_dir

WINDOW = 10
PART_WORDS = 2_000_000
#: Words are runs of 0-9, letters and all characters beyond ASCII.
_WORD_BYTES = word_bytes(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def benchmark_windows(items: list[tuple[str, bytes]], window: int) -> dict[int, dict[int, dict[bytes, list[str]]]]:
    """By window size and hash: the words of each window and the items that have it."""
    found: dict = defaultdict(lambda: defaultdict(dict))
    for item, text in items:
        words = Words([text], _WORD_BYTES)
        size = min(window, len(words.hashes))
        for at, h in enumerate(chain(words.hashes, size).tolist() if size else []):
            owners = found[size][h].setdefault(words.text(at, at + size), [])
            if item not in owners:
                owners.append(item)
    return {size: dict(by_hash) for size, by_hash in found.items()}


def _scan(texts: list[bytes], windows: dict, known: dict[int, np.ndarray]) -> Iterator[dict]:
    words = Words(texts, _WORD_BYTES)
    marked = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for size, hashes in known.items():
        seen = chain(words.hashes, size)
        if not len(seen):
            continue
        near = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
        for at in np.flatnonzero(hashes[near] == seen).tolist():
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            owners = windows[size][int(seen[at])].get(words.text(at, at + size))
            if owners and at + size <= words.first[text + 1]:
                marked[at] += 1
                marked[at + size] -= 1
                items[text].update(owners)
    hit = np.flatnonzero(np.diff((np.cumsum(marked) > 0).view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    for i in range(len(texts)):
        first, end = int(words.first[i]), int(words.first[i + 1])
        spans = []
        if i in items:
            for a, b in hit[(hit[:, 0] < end) & (hit[:, 1] > first)].tolist():
                a, b = max(a, first), min(b, end)
                spans.append({"first": a - first, "last": b - first, "start": int(words.starts[a] - words.begins[i]),
                              "end": int(words.ends[b - 1] - words.begins[i])})
        yield {"n_words": end - first, "hits": spans, "items": sorted(items.get(i, ()))}


def _scanner(shared, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
        [(n, pa.int64()) for n in ("first", "last", "start", "end")]))), ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        known = {size: np.sort(np.fromiter(by_hash, dtype=np.uint64)) for size, by_hash in windows.items()}
        for batch in batches:
            at = 0
            for block in blocks(batch.column(text_col).to_pylist()):
                part = batch.slice(at, len(block))
                at += len(block)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(_scan(block, windows, known)), kind)], [*part.schema.names, "_found"])
    return scan


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of about ``PART_WORDS`` words."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text")) \
                     .where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PART_WORDS)
    for k in range(parts):
        yield [(r["item"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The columns of ``docs`` in ``row`` and what was found in ``found``.

    ``found`` has ``n_words``, ``items`` (ids as text, sorted) and ``hits``:
    runs of hit words from ``first`` up to ``last`` and the bytes that they
    take, from ``start`` up to ``end``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    for k, items in enumerate(_parts(benchmark, item_col, item_text_col)):
        shared = spark.sparkContext.broadcast(benchmark_windows(items, window))
        plain = out.withColumn("_text", F.col(f"row.`{text_col}`").cast("binary"))
        found = plain.mapInArrow(_scanner(shared, "_text"),
                                 T.StructType([*plain.schema.fields, T.StructField("_found", _FOUND)])).drop("_text")
        if k == 0:
            out = found.withColumnRenamed("_found", "found")
            continue
        ensure_checkpoint_dir(spark)
        out = found.select("row", F.struct(
            F.col("found.n_words"), F.concat("found.hits", "_found.hits").alias("hits"),
            F.array_sort(F.array_union("found.items", "_found.items")).alias("items")).alias("found")).checkpoint()
    return out


def hit_words(found: str = "found") -> Column:
    """The number of words in any hit, those in several hits counted once."""
    ordered = F.sort_array(F.col(f"{found}.hits"))
    return F.aggregate(ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                       lambda seen, h: F.struct(
                           (seen["n"] + F.greatest(h["last"] - F.greatest(h["first"], seen["to"]), F.lit(0))).alias("n"),
                           F.greatest(h["last"], seen["to"]).alias("to")))["n"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return find_passages(docs, benchmark, text_col).where(F.size("found.items") == 0).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the hit words, and what stands between them, cut out of the text."""
    raw = F.col(f"row.`{text_col}`").cast("binary")
    ordered = F.sort_array("found.hits")
    # Each kept piece runs from the furthest end so far to the next start.
    kept = F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("to"), F.lit("").cast("binary").alias("text")),
        lambda seen, h: F.struct(
            F.greatest(seen["to"], h["end"]).alias("to"),
            F.concat(seen["text"], F.substr(raw, (seen["to"] + 1).cast("int"),
                                            F.greatest(h["start"] - seen["to"], F.lit(0)).cast("int"))).alias("text")))
    text = F.concat(kept["text"], F.substr(raw, (kept["to"] + 1).cast("int"))).cast("string")
    out = find_passages(docs, benchmark, text_col)
    cut = F.when(F.size("found.hits") > 0, text).otherwise(F.col(f"row.`{text_col}`"))
    return out.select(*[cut.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in ``benchmark``, and in which items."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.col("found.items")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(items) > 0).alias("contaminated"))
