"""Links texts by the Jaccard similarity of their word n-grams, exactly.

Two sets that overlap enough must share tokens near the start of any global
order of tokens. The join filters by several such orders:

1. In the first order, every text publishes its first tokens. A text whose own
   first tokens are not shared often enough has no partner and is set aside.
2. Equal sets become one. Tokens that no other remaining set has are counted
   but not compared, which again sets most texts aside.
3. What remains is paired where the start of the first order is shared, and a
   pair must share a token at the start of the other orders too before its
   sets are compared.

A group of near copies is not expanded into all pairs: each set is first
compared with the most typical set it meets, and pairs within a component
already found are skipped. No pair between different components is. Where many
different sets meet on one token, a grid of tasks shares their pairs, and each
task rules out unlike sets by arrays of sizes and signatures, not pair by pair.

Shared tokens are noted in a bitmap that grows with their number up to a fixed
size; a fuller one costs time, not links. Sets hold 64-bit hashes of n-grams. Null texts and texts without
words have an empty set and no links. Every row is a node of its own, also
where ids repeat; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.groups import connected_components, roots, with_group_facts
from riskloom.llm.membership import attach_few, bitmap_array, in_bitmap
from riskloom.llm.words import Words, blocks, chain, mixed, word_bytes
from riskloom.session import ensure_checkpoint_dir

_WORD_BYTES = word_bytes(b" \t\n\v\f\r")
#: Odd factors; multiplied by one, tokens are in another order.
_ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
#: Numbers of 64 bits in the signature of a set.
_SIGNATURE = 16
#: Share of a set's tokens that must be shared at its start, besides the first.
_MORE_SHARED = 0.1


@dataclass(frozen=True)
class Rule:
    """Sets of ``words``-word n-grams link from a similarity of ``percent`` hundredths.

    ``together`` sets that share a token are compared by one task; where more
    meet, they are dealt over a grid of tasks. ``bits`` is the most that a
    bitmap of tokens may have.
    """
    words: int = 5
    percent: int = 80
    bits: int = 1 << 29
    together: int = 2048

    def overlap(self, size: int) -> int:
        """Tokens that a set of ``size`` must at least share with a partner."""
        return -(-size * self.percent // 100)

    def shared(self, size: int) -> int:
        return 1 + int(size * _MORE_SHARED)

    def published(self, size: int) -> int:
        """First tokens to publish, so that partners find ``shared`` of theirs among them."""
        return size - self.overlap(size) + self.shared(-(-size * 100 // self.percent))


def ngram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in order; a short text is one n-gram."""
    block = Words(texts, _WORD_BYTES)
    grams = chain(block.hashes, words)
    for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if end - first >= words:
            yield np.unique(grams[first:end - words + 1])
        else:
            yield chain(block.hashes[first:end], end - first) if end > first else grams[:0]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(a) for a in arrays])
    values = np.concatenate([np.empty(0, dtype=np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _publisher(rule: Rule) -> Callable[[Column], Column]:
    @F.arrow_udf("array<long>")
    def publish(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _lists([s[:rule.published(len(s))].copy() for block in blocks(texts.to_pylist())
                          for s in ngram_sets(block, rule.words)])
    return publish


def _sifter(rule: Rule, shared) -> Callable[[Column], Column]:
    """Set size and, where a partner is possible, the set and two hashes of it."""
    @F.arrow_udf("struct<n long, print_a long, print_b long, tokens array<long>>")
    def sift(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, prints, kept = [], [], []
            for block in blocks(texts.to_pylist()):
                for s in ngram_sets(block, rule.words):
                    n = len(s)
                    start = s[:n - rule.overlap(n) + rule.shared(n)]
                    near = n > 0 and int(in_bitmap(shared.value, start).sum()) >= rule.shared(n)
                    sizes.append(n)
                    kept.append(s if near else s[:0])
                    prints.append((s.sum(), mixed(s * _ORDERS[0]).sum()) if near else (0, 0))
            both = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), _lists(kept)],
                ["n", "print_a", "print_b", "tokens"])
    return sift


def _trimmer(rule: Rule, shared) -> Callable[[Column], Column]:
    """The tokens that other sets have too, the first of them in every order, and a signature.

    Each token sets one bit of the signature, so a bit that only one of two
    sets has stands for a token that the other lacks.
    """
    @F.arrow_udf("struct<tokens array<long>, first array<long>, second array<long>, third array<long>, signature array<long>>")
    def trim(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            for row in sets:
                s = row.values.to_numpy(zero_copy_only=False).view(np.uint64)
                common = s[in_bitmap(shared.value, s)]
                most = max(0, len(common) - rule.overlap(len(s)) + 1)
                out[0].append(common if most else common[:0])
                out[1].append(common[:most])
                for k, factor in enumerate(_ORDERS):
                    out[2 + k].append(common[np.argsort(common * factor)[:most]])
                bits = np.zeros(64 * _SIGNATURE, dtype=np.uint8)
                bits[(common >> np.uint64(32)) % np.uint64(len(bits))] = 1
                out[4].append(np.packbits(bits).view(np.uint64))
            yield pa.StructArray.from_arrays([_lists(o) for o in out], ["tokens", "first", "second", "third", "signature"])
    return trim


def _shared_tokens(tokens: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the tokens (``token``) that occur more than once, with at least 16 bits for each as far as ``bits`` allows."""
    several = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("token").checkpoint()
    return bitmap_array(several, F.col("token"), min(bits, 1 << max(20, (16 * several.count()).bit_length())))


def _verified(pairs: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are similar enough."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("row").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n", "second", "third", "tokens")])
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    near = met.where(F.arrays_overlap("second_a", "second_b")).where(F.arrays_overlap("third_a", "third_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return near.where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * rule.percent).select("a", "b")


def _near_pairs(sets: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the rows that share a ``cell`` and may be similar enough; rows of a cell follow each other.

    Two sets share at most what follows the token they meet by, if that is
    their first common one, and lack at least the bits of each other's signature.
    """
    cell, component, signature = sets["cell"], sets["component"], sets["signature"]
    rest, common = sets["common"] - sets["place"], sets["common"]
    end = np.searchsorted(cell, cell, "right")
    left = np.arange(len(cell))
    for step in range(1, len(cell)):
        left = left[left + step < end[left]]
        if not len(left):
            break
        right = left + step
        least = (sets["n"][left] + sets["n"][right]) * percent
        near = (component[left] != component[right]) & (np.minimum(rest[left], rest[right]) * (100 + percent) >= least)
        a, b, least = left[near], right[near], least[near]
        one, other = signature[a], signature[b]
        shared = np.minimum(common[a] - np.bitwise_count(one & ~other).sum(axis=1, dtype=np.int64),
                            common[b] - np.bitwise_count(other & ~one).sum(axis=1, dtype=np.int64))
        near = shared * (100 + percent) >= least
        yield a[near], b[near]


def _pairer(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of sets (``a, b``) and their components from rows sorted by ``cell``; a cell is compared as a whole."""
    def pairs_of(table: pa.Table) -> pa.RecordBatch:
        sets = {c: table[c].to_numpy() for c in ("row", "n", "common", "place", "component", "cell")}
        sets["signature"] = table["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, _SIGNATURE)
        found = [np.concatenate(side) for side in zip((np.empty(0, dtype=np.int64),) * 2, *_near_pairs(sets, rule.percent))]
        swap = sets["component"][found[0]] > sets["component"][found[1]]
        a, b = np.where(swap, found[1], found[0]), np.where(swap, found[0], found[1])
        out = np.unique(np.stack([sets["row"][a], sets["row"][b], sets["component"][a], sets["component"][b]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(column) for column in out], ["a", "b", "_ca", "_cb"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            if not len(cells):
                continue
            last = int(np.searchsorted(cells, cells[-1]))
            if last or waiting and waiting[-1]["cell"][-1].as_py() != cells[0]:
                yield pairs_of(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield pairs_of(pa.Table.from_batches(waiting))
    return pair


def _set_links(sets: DataFrame, rule: Rule) -> DataFrame:
    """``node, component`` of the linked ones among distinct sets (``row, n, tokens``)."""
    spark = sets.sparkSession
    shared = spark.sparkContext.broadcast(_shared_tokens(sets.select(F.explode("tokens").alias("token")), rule.bits))
    nodes = sets.select("row", "n", _trimmer(rule, shared)(F.col("tokens")).alias("_s")) \
                .select("row", "n", "_s.*").where(F.size("first") > 0).checkpoint()
    shared.destroy()
    starts = nodes.select("row", "n", F.size("tokens").cast("long").alias("common"),
                          F.posexplode("first").alias("place", "token"))
    typical = F.struct((F.col("n") - F.col("common")).alias("own"), F.col("row").alias("row"))
    met = with_group_facts(starts, ["token"], {"_hub": typical}).where("group_size > 1").checkpoint()
    hubs = met.groupBy("row").agg(F.min("_hub").alias("_hub")).select(F.col("row").alias("a"), F.col("_hub.row").alias("b"))
    # A hub has fewer tokens of its own, or a smaller number, so these links never lead in a circle.
    first = roots(_verified(hubs.where("a <> b"), nodes, rule)).checkpoint()
    placed = met.join(first.select(F.col("node").alias("row"), "component"), "row", "left") \
                .select("row", "n", "common", "place", "token", "group_size", F.coalesce("component", "row").alias("component")).checkpoint()
    mixed_tokens = placed.groupBy("token").agg(F.min("component").alias("_low"), F.max("component").alias("_high")) \
                         .where("_low <> _high").select("token")
    open_ = placed.join(mixed_tokens, "token", "left_semi").join(nodes.select("row", "signature"), "row")
    parts = F.ceil(F.col("group_size") / rule.together)
    open_ = open_.withColumn("_part", F.pmod(F.xxhash64("row"), parts)) \
                 .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))) \
                 .withColumn("cell", F.xxhash64("token", F.least("_part", "_other"), F.greatest("_part", "_other")))
    # The work grows with the pairs, not the bytes, so the partitions are kept from being put together.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = open_.select("row", "n", "common", "place", "component", "signature", "cell") \
                 .repartition(tasks, "cell").sortWithinPartitions("cell") \
                 .mapInArrow(_pairer(rule), "a long, b long, _ca long, _cb long").distinct().checkpoint()
    links = _verified(pairs.select("a", "b"), nodes, rule).join(pairs, ["a", "b"])
    joined = connected_components(links.select(F.col("_ca").alias("a"), F.col("_cb").alias("b")))
    merged = joined.select(F.col("node").alias("component"), F.col("component").alias("_merged"))
    # Sets that the first comparison left alone take part in a merge as themselves.
    alone = merged.join(first.select("component").distinct(), "component", "left_anti") \
                  .select(F.col("component").alias("node"), F.col("_merged").alias("component"))
    return first.join(merged, "component", "left") \
                .select("node", F.coalesce("_merged", "component").alias("component")).unionByName(alone)


def link_texts(docs: DataFrame, rule: Rule, id_col: str = "doc_id", text_col: str = "text",
               tag: Column | None = None) -> DataFrame:
    """``id_col, n_shingles, component_id, tag, component_tag`` for every row.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. ``tag`` may be any integer about a row; ``component_tag`` is that
    of the row with the smallest id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        (F.lit(0).cast("long") if tag is None else tag).alias("tag"))
    tokens = texts.select(F.explode(_publisher(rule)(F.col("text"))).alias("token"))
    shared = spark.sparkContext.broadcast(_shared_tokens(tokens, rule.bits))
    sifted = texts.select("id", "tag", _sifter(rule, shared)(F.col("text")).alias("_s")) \
                  .select("id", "tag", "_s.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    shared.destroy()
    alone = sifted.where(F.size("tokens") == 0).select(
        "id", "n", F.col("id").alias("component_id"), "tag", F.col("tag").alias("component_tag"))

    def link(groups: DataFrame) -> DataFrame:
        """Components of the distinct sets, and the smallest id in each."""
        groups = groups.checkpoint()
        sets = sifted.join(groups.select("row"), "row", "left_semi").select("row", "n", "tokens")
        links = _set_links(sets, rule).select(F.col("node").alias("row"), "component")
        placed = groups.join(links, "row", "left").withColumn("component", F.coalesce("component", "row"))
        return with_group_facts(placed, ["component"], {"_best": F.col("_first")}, "_sets") \
            .select("print_a", "print_b", "n", "_best")

    first = F.struct(F.col("id").alias("id"), F.col("tag").alias("tag"))
    rows = sifted.where(F.size("tokens") > 0).select("id", "tag", "n", "print_a", "print_b", F.col("row").alias("_row"))
    linked = with_group_facts(rows, ["print_a", "print_b", "n"], {"row": F.col("_row"), "_first": first}, "_copies", link)
    out = alone.unionByName(linked.select("id", "n", F.col("_best.id").alias("component_id"), "tag",
                                          F.col("_best.tag").alias("component_tag")))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "tag", "component_tag")


def drop_near_copies(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every component, that with the smallest id.

    Rows that repeat both id and text share their fate; exact copies are
    better dropped before.
    """
    tag = F.xxhash64(F.col(id_col), F.col(text_col))
    linked = link_texts(docs, rule, id_col, text_col, tag)
    gone = linked.where("tag <> component_tag").select(F.col("tag").alias("_tag"), F.lit(True).alias("_gone")).distinct().checkpoint()
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), tag.alias("_tag"))
    return attach_few(packed, "_tag", gone).where("_gone is null").select("_row.*")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among ``documents``: four-word n-grams, a similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return link_texts(docs, Rule(words=4, percent=85)).select("doc_id", "n_shingles", "component_id")
