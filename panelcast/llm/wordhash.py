"""64-bit hashes of the words and word shingles of many texts at once.

The texts of a batch are laid end to end as UTF-8 bytes. Whether a byte
belongs to a word is looked up in a table of 256 entries, so a word is a run
of word bytes and every word of the batch is found and hashed in a few numpy
passes, without a Python object per word. Letters A-Z hash as a-z, which
equals lower-casing them first.

The hash of a word is a polynomial over random byte values in arithmetic
modulo 2**64, read from running sums: with ``S[i]`` the sum of the terms
before byte i, ``(S[end] - S[start]) * BASE**-start`` depends on the word's
bytes alone. A final mix spreads the bits. Such sums are equal for some pairs
of long words with a regular pattern, so words over ``LONG`` bytes are hashed
one by one. All constants come from a fixed seed, so hashes agree between
tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

U64 = np.uint64
#: BASE - 1 is not a multiple of 4, so swapped bytes keep almost all 64 bits apart.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 2**64)

LONG = 256
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Word bytes when white space alone separates words.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Word bytes when words are made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``hashes[first[i]:first[i + 1]]`` belong to text i; ``start`` and ``end``
    are byte positions within ``data``, the joined batch, and text i begins at
    byte ``origin[i]`` of it.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    origin: np.ndarray
    data: np.ndarray

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """All words in lower case with one space after each, as bytes, and
        where each word begins in them (with the end of the last)."""
        edge = np.zeros(len(self.data) + 2, np.int8)
        edge[self.start] += 1
        edge[self.end + 1] -= 1
        text = LOWER[self.data[np.cumsum(edge[: len(self.data)], dtype=np.int8).view(bool)]]
        at = np.concatenate([[0], np.cumsum(self.end - self.start + 1)])
        text[at[1:] - 1] = 0x20
        return text, at


#: Bytes of text hashed at a time, so that long texts need no more memory than short ones.
BLOCK = 1 << 18


def _powers(base: int) -> np.ndarray:
    table = np.full(BLOCK + LONG, base, U64)
    table[0] = 1
    return np.multiply.accumulate(table)


_UP, _DOWN = _powers(BASE), _powers(INVERSE)


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of every text of a string column; null counts
    as an empty text."""
    text = pa.large_string()
    ended = pc.binary_join_element_wise(texts.cast(text), pa.scalar("", text), pa.scalar("\n", text),
                                        null_handling="replace", null_replacement="")
    _, offsets, data = ended.buffers()
    origin = np.frombuffer(offsets, np.int64)[ended.offset: ended.offset + len(ended) + 1]
    joined = np.frombuffer(data or b"", np.uint8)[origin[0]: origin[-1]]
    origin = origin - origin[0]
    inside = np.zeros(len(joined) + 1, np.int8)
    inside[1:] = word_bytes[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    hashes, stop = np.empty(len(start), U64), np.minimum(end, start + LONG)
    blocks = np.flatnonzero(np.diff(start // BLOCK, prepend=-1, append=-1))
    for a, b in zip(blocks[:-1], blocks[1:]):
        piece, at = joined[start[a]: stop[b - 1]], start[a:b] - start[a]
        sums = np.zeros(len(piece) + 1, U64)
        np.cumsum(_VALUES[piece] * _UP[: len(piece)], out=sums[1:])
        hashes[a:b] = mix((sums[stop[a:b] - start[a]] - sums[at]) * _DOWN[at])
    for i in np.flatnonzero(end - start > LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(LOWER[joined[start[i]: end[i]]].tobytes())
    return Words(hashes, np.searchsorted(start, origin), start, end, origin, joined)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words of one text; a
    shorter text that has words is one shingle, an empty one has none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = words[: n - width + 1] * U64(3)
    for i in range(1, width):
        total = mix(total) + words[i: n - width + 1 + i]
    return mix(total + U64(width))


def text_batches(batches: Iterator[pa.RecordBatch], text: str,
                 max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text (one
    row at least), which bounds the arrays built per step."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
