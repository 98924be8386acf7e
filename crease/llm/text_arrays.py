"""Words, substrings and their hashes of many texts at once, as numpy arrays.

Texts are taken as UTF-8 bytes laid end to end. A prefix sum of polynomial terms
then gives the hash of any substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that all bits of the result depend on all of ``x``."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: A random number for each byte, and for each byte with A to Z in lower case.
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED = LETTERS.copy()
FOLDED[65:91] = LETTERS[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse, modulo 2^64."""
    if len(_powers[kind]) < n:
        steps = np.full(n, BASE if kind == "up" else INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def scaled(differences: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
    """Hashes that do not depend on the place, from differences of prefix hashes.

    ``starts`` has the first byte of each substring; a number is the first's, with the others following on.
    """
    if isinstance(starts, int):
        return differences * _power("down", starts + len(differences))[starts:]
    return differences * _power("down", int(starts.max(initial=0)) + 1)[starts]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """``h`` with ``h[j] - h[i]`` the unscaled hash of values ``i`` to ``j - 1``."""
    h = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", len(values)), out=h[1:])
    return h


class Texts:
    """A block of texts: their ``bytes`` and where each text starts and ends."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset :][: len(column) + 1]
        data = column.buffers()[2]
        self.bytes = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.starts = offsets[:-1] - offsets[0]
        self.ends = offsets[1:] - offsets[0]

    def prefix_hashes(self, letters: np.ndarray = LETTERS) -> np.ndarray:
        """``h`` with ``h[j] - h[i]`` the unscaled hash of bytes ``i`` to ``j - 1``."""
        return prefix_sums(letters[self.bytes])

    def word_places(self, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of each text's first word (one more at the end).

        ``gaps`` tells of each byte whether it separates words.
        """
        gap = gaps[self.bytes]
        edge = np.ones(len(gap) + 1, dtype=bool)
        edge[1:-1] = gap[:-1]
        edge[self.starts] = True
        first = np.flatnonzero(~gap & edge[:-1])
        edge[:-1] = gap
        edge[self.ends] = True
        last = np.flatnonzero(~gap & edge[1:]) + 1
        return first, last, np.append(np.searchsorted(first, self.starts), len(first))

    def word_hashes(self, first: np.ndarray, last: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
        """Hash of every word from its start and end."""
        h = self.prefix_hashes(letters)
        return mix((h[last] - h[first]) * _power("down", len(h))[first] + (last - first).astype(np.uint64))

    def words(self, letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and length of every word, and the number of each text's first word (one more at the end)."""
        first, last, texts = self.word_places()
        return self.word_hashes(first, last, letters), last - first, texts


def blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Batches cut into row slices of bounded text size; ``text`` is the text column's place."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES if len(sizes) else sizes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, Texts(part.column(text))
