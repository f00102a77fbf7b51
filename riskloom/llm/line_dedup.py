"""Drops lines that repeat an earlier line of the corpus, up to one edit.

An edit inserts, deletes or replaces one character. Of two such lines, each
has a variant with at most one character deleted that the other has too, so
lines that are to be compared meet on hashed variants.

A line has as many variants as characters. To emit few, a line is first cut
into ``SEGMENTS``: one edit leaves all but one of them as they were, so only
lines that share everything outside a segment emit variants, and only of that
segment. Groups of equal variants hand on their earliest lines, never pairs.
The edit distance is verified in the end.

Lines end with a line feed; blank lines stay. Lines under ``SHORTEST``
characters go only if they are equal. What counts as earlier is the id, then
the number of the line; a line stays if its only earlier likes lie more than
one edit away, also where a chain of edits leads to them. Null texts have no
lines and stay null. Rows are one document if both their ids and their texts
are equal; of different texts with the same id, any may be the earlier one.
Rows without an id come first. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.groups import with_group_facts
from riskloom.llm.membership import attach_few, bitmap_array, bitmap_pages, flag_members, in_bitmap
from riskloom.llm.words import blocks, mixed
from riskloom.session import ensure_checkpoint_dir

SHORTEST = 16
SEGMENTS = 4
BITS = 1 << 27
#: How a line takes part in a group of equal variants: by a replaced character, whole, or by a deleted one.
_REPLACED, _WHOLE, _DELETED = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_SALT = np.uint64(0xD6E8FEB86659FD93)


def _stretches(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all stretches, one after the other, and the stretch of each."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - (np.cumsum(size) - size - first)[owner], owner


class _Lines:
    """Hashes of any part of the lines in a block of texts, from sums over their characters."""

    def __init__(self, texts: list[bytes]):
        chars = np.frombuffer(b"\n".join(texts).decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        breaks = np.flatnonzero(chars == 10)
        self.start = np.concatenate(([0], breaks + 1))
        self.end = np.concatenate((breaks, [len(chars)]))
        self.size = self.end - self.start
        factors = np.full(len(chars) + 2, _BASE, dtype=np.uint64)
        factors[0] = 1
        sums = mixed(chars.astype(np.uint64) + _SALT) * np.multiply.accumulate(factors)[:len(chars)]
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(sums, dtype=np.uint64)))
        factors[1:] = pow(_BASE, -1, 1 << 64)
        self.back = np.multiply.accumulate(factors)

    def cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of what lies outside each segment, and the first and last bound of the segment.

        Rows are cuts, columns lines. The second half cuts a line as if it
        were one character shorter, as its partner may be.
        """
        hashes, firsts, ends = [], [], []
        for longer in (0, 1):
            base = self.size - longer
            for k in range(SEGMENTS):
                first = self.start + base * k // SEGMENTS
                end = self.end - (base - base * (k + 1) // SEGMENTS)
                before = (self.sums[first] - self.sums[self.start]) * self.back[self.start]
                after = (self.sums[self.end] - self.sums[end]) * self.back[end]
                hashes.append(mixed(before + mixed(after + _SALT * (base * SEGMENTS + k + 1).astype(np.uint64))))
                firsts.append(first)
                ends.append(end)
        return np.array(hashes), np.array(firsts), np.array(ends)

    def variants(self, close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashed variants of the segments whose outside is in ``close``, with the line and its role."""
        outside, first, end = self.cuts()
        near = in_bitmap(close, outside) & (self.size >= SHORTEST)
        found = []
        for role, half in ((_REPLACED, slice(0, SEGMENTS)), (_DELETED, slice(SEGMENTS, None))):
            _, line = np.nonzero(near[half])
            begin = first[half][near[half]]
            place, owner = _stretches(begin, end[half][near[half]] - begin)
            line = line[owner]
            start = self.start[line]
            left = ((self.sums[place] - self.sums[start]) * self.back[start]
                    + (self.sums[self.end[line]] - self.sums[place + 1]) * self.back[start + 1])
            where = place - start + 1 if role == _REPLACED else np.zeros(len(place), dtype=np.int64)
            found.append((self._closed(left, self.size[line] - 1, where), line, np.full(len(line), role)))
        line = np.flatnonzero(near[:SEGMENTS].any(axis=0))
        whole = (self.sums[self.end[line]] - self.sums[self.start[line]]) * self.back[self.start[line]]
        found.append((self._closed(whole, self.size[line], np.zeros(len(line), dtype=np.int64)), line, np.full(len(line), _WHOLE)))
        return tuple(np.concatenate(part) for part in zip(*found))

    @staticmethod
    def _closed(hashes: np.ndarray, size: np.ndarray, where: np.ndarray) -> np.ndarray:
        return mixed(hashes + mixed(size.astype(np.uint64) * _SALT + where.astype(np.uint64)))


def _digests(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(line, digest_size=16).digest() for line in lines), dtype=np.int64).reshape(-1, 2)


def _listed(counts: list[int], columns: dict[str, pa.Array]) -> pa.ListArray:
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + counts), pa.int32()), rows)


def _joined(parts: list[np.ndarray], like: np.ndarray) -> np.ndarray:
    return np.concatenate([like, *parts])


def _line_keys() -> Callable[[Column], Column]:
    """Number and hashes of every line that isn't blank; short lines have no outsides."""
    @F.arrow_udf("array<struct<no int, a long, b long, outsides array<long>>>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, numbers, digests, outsides, sizes = [], [], [], [], []
            for block in blocks(texts.to_pylist()):
                split = [text.split(b"\n") for text in block]
                lines = [line for part in split for line in part]
                full = np.array([bool(line.strip(b" ")) for line in lines])
                hashed = _Lines(block)
                long = hashed.size >= SHORTEST
                counts += [int(n) for n in np.add.reduceat(full.astype(np.int64), np.cumsum([0] + [len(part) for part in split[:-1]]))]
                numbers.append(np.concatenate([np.arange(len(part)) for part in split])[full])
                digests.append(_digests([line for line, some in zip(lines, full) if some]))
                outsides.append(hashed.cuts()[0].T[full & long].ravel())
                sizes.append(np.where(long[full], 2 * SEGMENTS, 0))
            none = np.empty(0, dtype=np.int64)
            both = _joined(digests, none.reshape(0, 2))
            bounds = np.cumsum(np.concatenate(([0], *sizes))).astype(np.int32)
            keys = _joined(outsides, none.view(np.uint64)).view(np.int64)
            yield _listed(counts, {"no": pa.array(_joined(numbers, none), pa.int32()), "a": pa.array(both[:, 0].copy()), "b": pa.array(both[:, 1].copy()),
                                   "outsides": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys))})
    return read


def _close_lines(close) -> Callable[[Column], Column]:
    """The lines of a text that share what lies outside a segment with another line."""
    @F.arrow_udf("array<struct<no int, a long, b long, line binary>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, numbers, found = [], [], []
            for block in blocks(texts.to_pylist()):
                hashed = _Lines(block)
                near = in_bitmap(close.value, hashed.cuts()[0]).any(axis=0) & (hashed.size >= SHORTEST)
                at = 0
                for text in block:
                    lines = text.split(b"\n")
                    chosen = [no for no in np.flatnonzero(near[at:at + len(lines)]).tolist() if lines[no].strip(b" ")]
                    at += len(lines)
                    counts.append(len(chosen))
                    numbers += chosen
                    found += [lines[no] for no in chosen]
            both = _digests(found)
            yield _listed(counts, {"no": pa.array(numbers, pa.int32()), "a": pa.array(both[:, 0].copy()), "b": pa.array(both[:, 1].copy()),
                                   "line": pa.array(found, pa.binary())})
    return find


def _variants(close, shared=None) -> Callable[[Column], Column]:
    """The hashed variants of a line with its role in each; only those in ``shared``, if given."""
    @F.arrow_udf("array<struct<hash long, role int>>")
    def emit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in batches:
            counts, hashes, roles = [], [], []
            for block in blocks(lines.to_pylist()):
                found, line, role = _Lines(block).variants(close.value)
                if shared is not None:
                    met = in_bitmap(shared.value, found)
                    found, line, role = found[met], line[met], role[met]
                order = np.lexsort((role, found, line))
                found, line, role = found[order], line[order], role[order]
                new = np.ones(len(line), dtype=bool)
                new[1:] = (np.diff(line) != 0) | (found[1:] != found[:-1]) | (np.diff(role) != 0)
                counts += np.bincount(line[new], minlength=len(block)).tolist()
                hashes.append(found[new])
                roles.append(role[new])
            none = np.empty(0, dtype=np.int64)
            yield _listed(counts, {"hash": pa.array(_joined(hashes, none.view(np.uint64)).view(np.int64)),
                                   "role": pa.array(_joined(roles, none), pa.int32())})
    return emit


def _near_copies(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``a, b, near``: for distinct lines, the earliest line one edit away, if it is earlier."""
    spark = texts.sparkSession
    outsides = lines.select("a", F.explode("outsides").alias("outside"))
    crowded = outsides.groupBy("outside").agg(F.min("a").alias("_low"), F.max("a").alias("_high")).where("_low <> _high")
    close = spark.sparkContext.broadcast(bitmap_array(crowded, F.col("outside"), BITS))
    candidates = texts.select("id", F.explode(_close_lines(close)(F.col("text"))).alias("_l")).select("id", "_l.*") \
                      .groupBy("a", "b").agg(F.min(F.struct("id", "no")).alias("first"), F.any_value("line").alias("line")).checkpoint()
    several = candidates.select(F.explode(_variants(close)(F.col("line"))).alias("_v")) \
                        .groupBy(F.col("_v.hash").alias("hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = spark.sparkContext.broadcast(bitmap_array(several, F.col("hash"), BITS))
    met = candidates.select("a", "b", "first", F.explode(_variants(close, shared)(F.col("line"))).alias("_v")).select("a", "b", "first", "_v.*")
    known = F.struct("first", "a", "b")
    least = {f"_{role}": F.when(F.col("role") == role, known) for role in (_REPLACED, _WHOLE, _DELETED)}
    told = with_group_facts(met, ["hash"], least)
    partner = (F.when(F.col("role") == _REPLACED, F.col(f"_{_REPLACED}"))
               .when(F.col("role") == _WHOLE, F.col(f"_{_DELETED}")).otherwise(F.col(f"_{_WHOLE}")))
    pairs = told.withColumn("_to", partner).where(F.col("_to.first") < F.col("first")) \
                .select("a", "b", F.col("_to.first").alias("near"), F.col("_to.a").alias("_a"), F.col("_to.b").alias("_b")).distinct()
    line = F.col("line").cast("string")
    other = candidates.select(F.col("a").alias("_a"), F.col("b").alias("_b"), line.alias("_line"))
    verified = pairs.join(candidates.select("a", "b", line.alias("line")), ["a", "b"]).join(other, ["_a", "_b"]) \
                    .where(F.levenshtein("line", "_line", 1) >= 0)
    return verified.groupBy("a", "b").agg(F.min("near").alias("near")).checkpoint()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``repeated``, the numbers from 0 of the lines to drop; only documents that have any."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    lines = texts.select("id", F.explode(_line_keys()(F.col("text"))).alias("_l")).select("id", "_l.*").checkpoint()
    near = _near_copies(texts, lines)
    several = lines.groupBy("a").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("a").unionByName(near.select("a"))
    suspects = flag_members(lines.select("id", "no", "a", "b"), [F.col("a")], bitmap_pages(several, [F.col("a")], BITS), "_met", BITS) \
        .where("_met").drop("_met")
    place = F.struct("id", "no")
    rows = with_group_facts(suspects, ["a", "b"], {"first": place}, "_n", lambda groups: groups.join(near, ["a", "b"], "left"))
    gone = (F.col("first") < place) | F.coalesce(F.col("near") < place, F.lit(False))
    return rows.where(gone).groupBy(F.col("id").alias(id_col)).agg(F.sort_array(F.collect_set("no")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the text, and ``repeated``, how many."""
    key = F.struct(F.col(id_col).alias("id"), F.md5(F.col(text_col).cast("binary")).alias("text"))
    found = repeated_lines(docs.select(key.alias("_id"), F.col(text_col).alias("_text")), "_id", "_text") \
        .withColumnRenamed("repeated", "_gone").checkpoint()
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), key.alias("_id"))
    told = attach_few(packed, "_id", found)
    text = F.col(f"_row.`{text_col}`")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, no: ~F.array_contains("_gone", no)), "\n")
    cut = F.when(F.col("_gone").isNull(), text).otherwise(left)
    return told.select(*[cut.alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "repeated"],
                       F.coalesce(F.size("_gone"), F.lit(0)).alias("repeated"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
