"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens by the vocabulary's pattern. A minimal
perfect hash finds the pre-tokens that are tokens themselves; the others are
merged from their bytes, which form a linked list while a heap holds the
pairs that can still be merged, lowest rank first.

Null texts count as empty and have no tokens; null ids decode to nothing. No
string is special: the spelling of a control token is ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.perfect_hash import PerfectHash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a worker remembers in each of two generations, and the longest ones among them.
REMEMBERED, LONGEST_REMEMBERED = 250_000, 48


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [token for _, token in ranked]


class Vocabulary:
    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of ``piece``: its lowest-ranked pair is merged first, the leftmost of equals."""
        size = len(piece)
        ends = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, size - 1))
        rank_of = self.ranks.get
        heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := rank_of(piece[at:at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = ends[at]
            if not middle or middle >= size or ends[middle] != end:
                continue  # one of the two parts has changed
            ends[at], ends[middle] = end, 0
            if end < size:
                before[end] = at
                if (rank := rank_of(piece[at:ends[end]])) is not None:
                    heapq.heappush(heap, (rank, at, ends[end]))
            if (left := before[at]) >= 0 and (rank := rank_of(piece[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at:ends[at]]])
            at = ends[at]
        return ids


class Encoder:
    """Encodes texts and remembers the ids of recent pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.older = vocabulary, {}, {}
        self.pattern = regex.compile(PATTERN)

    def encode(self, text: str) -> np.ndarray:
        pieces = self.pattern.findall(text)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = []
        for piece in set(pieces).difference(known):
            if piece in older:
                known[piece] = older[piece]
            else:
                new.append(piece)
        raw = [p.encode() for p in new]
        long = {}
        for piece, data, number in zip(new, raw, self.vocabulary.whole.find(raw)):
            ids = (number,) if number >= 0 else tuple(self.vocabulary.merge(data))
            (known if len(piece) <= LONGEST_REMEMBERED else long)[piece] = ids
        if long:
            known = known | long
        return np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), dtype=np.int32)


def encode_column(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """The ids of ``text``: an array of int."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(Encoder(vocabulary))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for texts in batches:
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0] + [len(i) for i in ids])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    return encode(text)


def decode_column(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that ``ids`` stand for."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.binary())
        for lists in batches:
            # The tokens lie side by side in one buffer, so a text is a stretch of it.
            spelled = tokens.take(lists.flatten())
            _, ends, data = spelled.buffers()
            ends = np.frombuffer(ends, dtype=np.int32, count=len(spelled) + 1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            texts = ends[np.concatenate([[0], np.cumsum(sizes)])]
            yield pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(texts.tobytes()), data])
    return decode(ids)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return Vocabulary(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    vocabulary = load_vocabulary(tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = docs.select("doc_id", encode_column(spark, vocabulary, F.col("text")).alias("ids"))
    both = ids.select("doc_id", "ids", decode_column(spark, vocabulary, F.col("ids")).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
