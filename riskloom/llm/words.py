"""Word positions and hashes of many texts at once, with numpy.

Texts are handled as UTF-8 bytes with A to Z in lower case. A table says
which byte values belong to words; the bytes of characters beyond ASCII
always do, so a word never ends inside a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Texts are joined up to about this many bytes; numpy needs some 60 times as much.
BLOCK_BYTES = 1 << 20


def word_bytes(separators: bytes) -> np.ndarray:
    """The table of bytes that belong to words: all but ``separators``, a blank among them."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit spread over the others."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    """The factors of the first ``n`` bytes of a word in its hash."""
    factors = np.full(n, _BASE, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def find_words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``."""
    edges = np.flatnonzero(np.diff(table[data].view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of ``data``; none of them is empty."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = data[np.repeat(starts, sizes) + place].astype(np.uint64) + np.uint64(1)
    values *= powers(int(sizes.max()))[place]
    return mixed(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mixed(out * _BASE + hashes[k:k + n])
    return out


def blocks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts, null as empty, in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def stretches(text: bytes, table: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[bytes]:
    """``text`` in stretches of at most ``most`` bytes, cut between words; only a word that is longer makes a longer one."""
    text = text.lower() if len(text) > most else text
    at = 0
    while len(text) - at > most:
        gaps = np.flatnonzero(~table[np.frombuffer(text, dtype=np.uint8, count=most, offset=at)])
        end = at + most
        if len(gaps):
            end = at + int(gaps[-1]) + 1
        else:
            while end < len(text) and not len(gaps):
                gaps = np.flatnonzero(~table[np.frombuffer(text, dtype=np.uint8, count=min(most, len(text) - end), offset=end)])
                end = end + int(gaps[0]) + 1 if len(gaps) else min(end + most, len(text))
        yield text[at:end]
        at = end
    yield text[at:]


class Words:
    """The words of a block of texts; ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, texts: list[bytes], table: np.ndarray):
        self.data = _LOWER[np.frombuffer(b" ".join(texts), dtype=np.uint8)]
        self.starts, self.ends = find_words(self.data, table)
        self.hashes = hash_words(self.data, self.starts, self.ends)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.begins = begins
        self.first = np.searchsorted(self.starts, begins)

    def text(self, start: int, end: int) -> bytes:
        """The words from ``start`` up to ``end``, with a blank between them."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end]))
