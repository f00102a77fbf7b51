"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed vocabulary. A
word can be cut into pieces in many ways; a forward pass sums the products of
the piece probabilities over all of them, however long the word, and a text
scores the product over its words. The language with the highest score wins.

Piece probabilities are the shares of the pieces among all that occur in the
labelled texts of a language, from whole texts and all labelled rows. Texts
that are null or have no letter are ``und``, with score 0; so is every text
when nothing is labelled. Repeated rows are scored each on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.bpe import RANK_FILE, read_ranks
from riskloom.llm.words import Words, blocks, hash_words, mixed, powers, stretches, word_bytes

UNKNOWN = "und"
#: Words of up to so many bytes are scored together with those of the same length.
SHORT_WORD = 32
#: Pieces are no longer than this; a blank at their beginning counts.
LONGEST_PIECE = 33
#: Probabilities below this are summed anew as logarithms, before they are lost.
_LEAST = 1e-280
#: Added to every count, so that no piece is impossible.
SMOOTHING = 0.1
_LETTERS = word_bytes(bytes(b for b in range(0x80) if not chr(b).isalpha()))
_BLANK = 0x20
_POWERS = powers(LONGEST_PIECE)


class Pieces:
    """The pieces of a vocabulary that words consist of, found by their hashes."""

    def __init__(self, tokens: list[bytes]):
        usable = {t for t in tokens if 0 < len(t) <= LONGEST_PIECE and t == t.lower()
                  and _LETTERS[list(t.removeprefix(b" "))].all()}
        usable |= {bytes([b]) for b in np.flatnonzero(_LETTERS)} | {b" "}
        kept = sorted(usable)
        data = np.frombuffer(b"".join(kept), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in kept])
        self.hashes = hash_words(data, np.concatenate([[0], ends[:-1]]), ends)
        self.size = len(kept)
        self.shift = np.uint64(64 - max(8, (self.size * 16).bit_length()))
        self.table = np.full(1 << int(64 - int(self.shift)), -1, dtype=np.int32)
        for number, slot in enumerate((self.hashes >> self.shift).tolist()):
            while self.table[slot] >= 0:
                slot = (slot + 1) % len(self.table)
            self.table[slot] = number

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 for other strings."""
        slots = (hashes >> self.shift).astype(np.int64)
        found = self.table[slots]
        taken = np.flatnonzero(found >= 0)
        wrong = taken[self.hashes[found[taken]] != hashes[taken]]
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) % len(self.table)
            found[wrong] = self.table[slots[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.hashes[found[wrong]] != hashes[wrong])]
        return found

    def within(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and numbers of the pieces in ``words``: a row of bytes each, all of one length."""
        letters = words.T.astype(np.uint64) + np.uint64(1)
        for start in range(len(letters)):
            running = np.zeros(len(words), dtype=np.uint64)
            for size, letter in enumerate(letters[start:start + LONGEST_PIECE], 1):
                running += letter * _POWERS[size - 1]
                yield start, start + size, self.find(mixed(running + np.uint64(size)))

    def within_long(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, start, end and number of every piece in ``words`` of any length, in order of end and word."""
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(owner)) - first[owner]
        letters = np.concatenate(words).astype(np.uint64) + np.uint64(1)
        running, starts = np.zeros(len(letters), dtype=np.uint64), np.arange(len(letters))
        parts = []
        for size in range(1, LONGEST_PIECE + 1):
            starts = starts[place[starts] + size <= sizes[owner[starts]]]
            running[starts] += letters[starts + size - 1] * _POWERS[size - 1]
            found = self.find(mixed(running[starts] + np.uint64(size)))
            real = starts[found >= 0]
            parts.append((owner[real], place[real], place[real] + size, found[found >= 0]))
        word, start, end, found = map(np.concatenate, zip(*parts))
        order = np.lexsort((word, end))
        return word[order], start[order], end[order], found[order]


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray, list[np.ndarray]]:
    """Number of each word among the distinct ones, their counts, and numbers and bytes of the short and of the long ones.

    Short words lie in one array for each length. Every word has a blank
    before it, as pieces that begin a word do.
    """
    _, first, numbers, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    sizes = (words.ends - words.starts)[first]
    groups = []
    for size in np.unique(sizes[sizes <= SHORT_WORD]):
        own = np.flatnonzero(sizes == size)
        letters = words.data[words.starts[first[own]][:, None] + np.arange(size)]
        groups.append((own, np.concatenate([np.full((len(own), 1), _BLANK, dtype=np.uint8), letters], axis=1)))
    long = np.flatnonzero(sizes > SHORT_WORD)
    spelled = [np.concatenate([[_BLANK], words.data[words.starts[k]:words.ends[k]]]).astype(np.uint8) for k in first[long].tolist()]
    return numbers, counts, groups, long, spelled


def _stretched(texts: list[bytes | None]) -> tuple[np.ndarray, Iterator[list[bytes]]]:
    """The texts in blocks, very long ones in several pieces, and the text of each piece."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in stretches(text or b"", _LETTERS)]
    return np.array([i for i, _ in pieces], dtype=np.int64), blocks(piece for _, piece in pieces)


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text")
            for lang in dict.fromkeys(langs):
                total = totals.setdefault(lang, np.zeros(pieces.size))
                for block in _stretched(texts.take(pa.array(np.flatnonzero(langs == lang))).to_pylist())[1]:
                    _, counts, groups, long, spelled = _distinct(Words(block, _LETTERS))
                    for own, letters in groups:
                        for _, _, found in pieces.within(letters):
                            real = np.flatnonzero(found >= 0)
                            np.add.at(total, found[real], counts[own[real]])
                    if len(long):
                        word, _, _, found = pieces.within_long(spelled)
                        np.add.at(total, found, counts[long[word]])
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                                              pa.array(total[seen].astype(np.int64))], ["lang", "piece", "n"])
    return count


class Model:
    def __init__(self, pieces: Pieces, langs: list[str], shares: np.ndarray):
        """``shares[i, k]`` is the probability of piece i in language k."""
        self.pieces, self.langs, self.shares = pieces, langs, shares

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        size = words.shape[1]
        reached = np.zeros((size + 1, len(words), len(self.langs)))
        reached[0] = 1
        for start, end, found in self.pieces.within(words):
            real = np.flatnonzero(found >= 0)
            reached[end, real] += reached[start, real] * self.shares[found[real]]
        lost = np.flatnonzero((reached[size] < _LEAST).any(axis=1))
        reached[size, lost] = 1
        scores = np.log(reached[size])
        if len(lost):
            scores[lost] = self.long_word_scores(list(words[lost]))
        return scores

    def long_word_scores(self, words: list[np.ndarray]) -> np.ndarray:
        """The same for words of any length: sums of logarithms, one place after the other in all words at once."""
        word, start, end, found = self.pieces.within_long(words)
        sizes = np.array([len(w) for w in words])
        base = np.cumsum(sizes + 1) - sizes - 1
        reached = np.zeros((int((sizes + 1).sum()), len(self.langs)))
        bounds = np.searchsorted(end, np.arange(1, int(sizes.max()) + 2))
        logs = np.log(self.shares)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            paths = reached[base[word[a:b]] + start[a:b]] + logs[found[a:b]]
            # Every byte is a piece, so each word that goes on has a path to this place.
            new = np.flatnonzero(np.diff(word[a:b], prepend=-1))
            most = np.maximum.reduceat(paths, new)
            each = np.repeat(most, np.diff(new, append=b - a), axis=0)
            reached[base[word[a:b][new]] + end[a]] = most + np.log(np.add.reduceat(np.exp(paths - each), new))
        return reached[base + sizes]

    def _block_scores(self, texts: list[bytes]) -> np.ndarray:
        words = Words(texts, _LETTERS)
        numbers, counts, groups, long, spelled = _distinct(words)
        scores = np.zeros((len(counts), len(self.langs)))
        for own, letters in groups:
            scores[own] = self.word_scores(letters)
        if len(long):
            scores[long] = self.long_word_scores(spelled)
        running = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(scores[numbers], axis=0)])
        return running[words.first[1:]] - running[words.first[:-1]]

    def text_scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Log-probability of each text in each language."""
        owners, blocks_ = _stretched(texts)
        scores = np.zeros((len(texts), len(self.langs)))
        if len(texts):
            np.add.at(scores, owners, np.concatenate([self._block_scores(block) for block in blocks_]))
        return scores


def learn(labelled: DataFrame, tokens: list[bytes], text_col: str = "text", lang_col: str = "lang") -> Model:
    """Piece probabilities of every language in ``lang_col``; rows without one are left out."""
    bound_batches(labelled.sparkSession)
    pieces = Pieces(tokens)
    shared = labelled.sparkSession.sparkContext.broadcast(pieces)
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.lower(F.col(text_col)).cast("binary").alias("text"))
    counts = rows.mapInArrow(_counter(shared), "lang string, piece long, n long") \
                 .groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    # At most one row per piece and language.
    table = counts.toPandas()
    shared.destroy()
    langs = sorted(table["lang"].unique())
    shares = np.full((pieces.size, len(langs)), SMOOTHING)
    shares[table["piece"].to_numpy(), np.searchsorted(langs, table["lang"])] += table["n"].to_numpy()
    return Model(pieces, langs, shares / shares.sum(axis=0))


def identify(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the winner's share of all languages' probability."""
    if not model.langs:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang string, score double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            scores = model.text_scores(texts.to_pylist())
            best = scores.argmax(axis=1)
            sums = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.array([{"lang": model.langs[k], "score": float(1 / s)} for k, s in zip(best, sums)], kind)

    known = score(F.lower(text).cast("binary"))
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), known).otherwise(none)


def held_out(id_: Column) -> Column:
    """True for the third of the ids that is kept from learning."""
    return F.coalesce(F.crc32(id_.cast("string")) % 3 == 1, F.lit(False))


def learn_from_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> Model:
    """A model of the labelled documents that are not held out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return learn(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"), read_ranks(path))


def document_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, from its text alone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_from_documents(docs, tokenizer_dir)
    found = docs.select("doc_id", identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
