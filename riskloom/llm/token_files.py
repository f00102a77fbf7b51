"""Writes the token ids of a corpus as files from which single documents can be read.

Documents are stored in order of their id, and every token has a number in the
whole corpus. Each document is compressed on its own, as short documents are
read one by one; so that this loses little, all share a zstandard dictionary
trained on id arrays. A written corpus is a folder with three tables:

* ``packs``: documents in packs of about ``PACK_BYTES``, with the smallest and
  greatest id of each, so that a reader opens only the packs it needs. A pack is
  a header (``MAGIC``, the bytes of an id, the digest of the dictionary, the
  number of documents), where each document ends, how many ids it has, and the
  compressed documents.
* ``dictionary``: the shared dictionary.
* ``starts``: how many ids stand before each written partition.

Null texts count as empty and have only the end id. Documents with a null id come
first; repeated rows are documents of their own, equal ids in any order. An
empty table gives an empty corpus. No string in a text is special.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from riskloom.llm.batches import bound_batches
from riskloom.llm.bpe import PATTERN
from riskloom.session import ensure_checkpoint_dir, fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sI8sI")
PACK_BYTES = 1 << 20
#: The dictionary is trained on about so many documents, chosen by a hash of their id, those of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 16_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Words whose ids a worker remembers in each of two generations, and the longest ones among them.
REMEMBERED, LONGEST_REMEMBERED = 800_000, 48

_SPACES = re.compile(r"\s\s")
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class IdEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library and remembers the ids of recent words.

    No token reaches over a single blank between two other characters, so
    texts are cut there and each different word goes through the library once.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        if self.tokenizer.normalizer is not None or type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel":
            raise ValueError(f"{file} is not a plain byte-level BPE")
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code)
        self.characters = _byte_characters()
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """The ids of one pre-token."""
        found = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
        return array(self.code, [t.id for t in found]).tobytes()

    def _letters(self, letters: str) -> bytes:
        """The ids of a pre-token of letters with a blank before them, which is a word too."""
        found = self.known.get(letters) or self.older.get(letters) or self._piece(" " + letters)
        if len(letters) <= LONGEST_REMEMBERED:
            self.known[letters] = found
        return found

    def _other(self, piece: str) -> bytes:
        """The ids of any other pre-token, mostly signs between words."""
        if piece[:1] == " " and piece[1:].isalpha():
            return self._letters(piece[1:])
        if piece not in self.signs:
            if len(piece) > 3:
                return self._piece(piece)
            self.signs[piece] = self._piece(piece)
        return self.signs[piece]

    def _part(self, text: str) -> bytes:
        return b"".join(map(self._other, self.pattern.findall(text)))

    def _word(self, word: str) -> bytes:
        """The ids of a word with a blank before it; letters and one more character are two pre-tokens."""
        if word.isalpha():
            return self._letters(word)
        if word[:-1].isalpha():
            return self._letters(word[:-1]) + self._other(word[-1])
        return self._part(" " + word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``type``."""
        if len(self.known) > REMEMBERED:
            self.known, self.older, self.signs = {}, self.known, {}
        known = self.known
        out = []
        for text in texts:
            first, *words = _SINGLE_BLANK.split(text) if _SPACES.search(text) else text.split(" ")
            long = {}
            for word in set(words).difference(known):
                ids = self.older.get(word) or self._word(word)
                (known if len(word) <= LONGEST_REMEMBERED else long)[word] = ids
            known.update(long)
            out.append(self._part(first) + b"".join(map(known.__getitem__, words)))
            for word in long:
                del known[word]
        return out


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for data like ``samples``; where they are too few to train on, they are the dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        together = b"".join(samples)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(together, zstandard.DICT_TYPE_RAWCONTENT) if len(together) >= 8 else None


def _digest(dictionary: bytes | None) -> bytes:
    return sha256(dictionary or b"").digest()[:8]


def _load(dictionary: bytes | None) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _compressor(shared, end_id: int, dictionary: bytes | None):
    @F.arrow_udf("struct<n int, data binary>")
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        end = np.array([end_id], dtype=encoder.type).tobytes()
        frames = zstandard.ZstdCompressor(level=LEVEL, dict_data=_load(dictionary), write_dict_id=False)
        for texts in batches:
            ids = [i + end for i in encoder.encode([t or "" for t in texts.to_pylist()])]
            yield pa.StructArray.from_arrays([pa.array([len(i) // len(end) for i in ids], pa.int32()),
                                              pa.array(map(frames.compress, ids), pa.binary())], ["n", "data"])
    return compress


def pack_documents(counts: list[int], frames: list[bytes], width: int, digest: bytes) -> bytes:
    ends = np.cumsum([len(f) for f in frames], dtype="<u4")
    return b"".join([_HEADER.pack(MAGIC, width, digest, len(frames)), ends.tobytes(), np.array(counts, dtype="<u4").tobytes(), *frames])


def unpack_documents(pack: bytes, dictionary: bytes | None, wanted: list[int] | None = None) -> tuple[np.ndarray, list[bytes]]:
    """How many ids each document of a pack has, and the ids of the ``wanted`` ones as 32-bit numbers."""
    magic, width, digest, n = _HEADER.unpack_from(pack)
    if magic != MAGIC or digest != _digest(dictionary):
        raise ValueError("the pack is damaged or was written with another dictionary")
    ends, counts = np.frombuffer(pack, dtype="<u4", count=2 * n, offset=_HEADER.size).reshape(2, n)
    begin = _HEADER.size + 8 * n
    places = [begin, *(begin + ends.astype(np.int64)).tolist()]
    frames = zstandard.ZstdDecompressor(dict_data=_load(dictionary))
    return counts, [np.frombuffer(frames.decompress(pack[places[k]:places[k + 1]]), dtype=f"<u{width}").astype("<u4").tobytes()
                    for k in (range(n) if wanted is None else wanted)]


def _packer(width: int, digest: bytes):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, frames, size, before = [], [], [], 0, 0

        def packed() -> pa.RecordBatch:
            columns = {"part": pa.array([part]), "before": pa.array([before]), "n": pa.array([sum(counts)]),
                       "ids": pa.array([ids], pa.list_(id_type)), "pack": pa.array([pack_documents(counts, frames, width, digest)])}
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        for batch in batches:
            id_type = batch.schema.field("id").type
            for part, id_, n, data in zip(*(batch.column(c).to_pylist() for c in ("part", "id", "n", "data"))):
                ids.append(id_)
                counts.append(n)
                frames.append(data)
                size += len(data)
                if size >= PACK_BYTES:
                    yield packed()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if frames:
            yield packed()
    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> None:
    """Encodes every text of ``docs``, ends it with ``end_id`` and writes the corpus to ``path``, a new folder."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoder = IdEncoder(tokenizer_file)
    # About as many rows as wanted have a hash under this share of all; the limit only guards against repeated rows.
    one_in = 1 + docs.count() // SAMPLE_DOCUMENTS
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).where(F.length("text").between(1, SAMPLE_CHARACTERS))
    trained = train_dictionary(encoder.encode([r["text"] for r in sample.select("text").limit(2 * SAMPLE_DOCUMENTS).collect()]))
    dictionary = trained and trained.as_bytes()
    spark.createDataFrame([(_digest(dictionary), dictionary)], "digest binary, dictionary binary").coalesce(1) \
         .write.parquet(f"{path}/dictionary")
    encoder.known = {}
    shared = spark.sparkContext.broadcast(encoder)
    encoded = docs.select("id", _compressor(shared, end_id, dictionary)(F.col("text")).alias("_e")) \
                  .select("id", "_e.*", F.monotonically_increasing_id().alias("_row")).checkpoint()
    placed = encoded.repartitionByRange("id", "_row").sortWithinPartitions("id", "_row") \
                    .select(F.spark_partition_id().cast("long").alias("part"), "id", "n", "data")
    packs = placed.mapInArrow(_packer(encoder.type.itemsize, _digest(dictionary)), T.StructType([
        T.StructField("part", T.LongType()), T.StructField("before", T.LongType()), T.StructField("n", T.LongType()),
        T.StructField("ids", T.ArrayType(encoded.schema["id"].dataType)), T.StructField("pack", T.BinaryType())]))
    packs.select("part", "before", "n", F.array_min("ids").alias("low"), F.array_max("ids").alias("high"), "ids", "pack") \
         .write.option("compression", "none").parquet(f"{path}/packs")
    sizes = sorted(map(tuple, spark.read.parquet(f"{path}/packs").groupBy("part").agg(F.max(F.col("before") + F.col("n"))).collect()))
    starts = list(zip([p for p, _ in sizes], accumulate((n for _, n in sizes), initial=0)))
    spark.createDataFrame(starts, "part long, start long").coalesce(1).write.parquet(f"{path}/starts")


def _unpacker(dictionary: bytes | None, wanted: list | None):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, pack in zip(*(batch.column(c) for c in ("start", "ids", "pack"))):
                ids = ids.values
                chosen = None if wanted is None else [k for k, i in enumerate(ids.to_pylist()) if i in wanted]
                counts, found = unpack_documents(pack.as_py(), dictionary, chosen)
                starts = start.as_py() + np.cumsum(counts, dtype=np.int64) - counts
                places = pa.array(range(len(ids)) if chosen is None else chosen, pa.int64())
                yield pa.RecordBatch.from_arrays([ids.take(places), pa.array(starts[places.to_numpy()]), pa.array(found, pa.binary())],
                                                 ["id", "start", "ids"])
    return unpack


def read_token_files(spark: SparkSession, path: str, documents: list | None = None) -> DataFrame:
    """``id, start, ids`` of the documents in a written corpus: all, or those with an id in ``documents``.

    ``start`` is the number of ids in all documents before it; ``ids`` are
    little-endian 32-bit numbers, ready for ``numpy.frombuffer``.
    """
    bound_batches(spark)
    dictionary = spark.read.parquet(f"{path}/dictionary").first()["dictionary"]
    packs = spark.read.parquet(f"{path}/packs")
    if documents is not None:
        near = F.lit(False)
        for document in documents:
            near |= (F.col("low") <= document) & (F.col("high") >= document)
        packs = packs.where(near)
    starts = F.broadcast(spark.read.parquet(f"{path}/starts"))
    placed = packs.join(starts, "part").select((F.col("start") + F.col("before")).alias("start"), "ids", "pack")
    return placed.mapInArrow(_unpacker(dictionary and bytes(dictionary), documents), T.StructType([
        T.StructField("id", packs.schema["ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType())]))


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Writes the ids of all documents to ``out``, a new folder by default, and reads them back."""
    out = out or fresh_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out,
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, out).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                               F.crc32("ids").alias("ids_crc32"))
