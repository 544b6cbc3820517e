"""Documents as byte arrays: the shared ground of the text operators.

Arrow hands each task whole batches of documents.  These helpers view a
batch's texts as one UTF-8 byte array with offsets, find words in it and hash
any byte range, all with numpy, so no Python string is made per word.
Batches are cut into blocks of about a megabyte to bound a task's memory; a
document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps ASCII capitals to small letters and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Separators of lower-cased text in which only ASCII letters, digits and
#: characters beyond ASCII belong to words.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of rows with about ``max_bytes`` of text.

    A null text reads as empty.  A single longer text makes a block of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
            stop = min(stop, len(text))
            yield batch.slice(start, stop - start), data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
            start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses a document's end."""
    inside = ~separators[data]
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[:-1] = inside
    before[offsets] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    return starts, ends


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(factor: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        step = factor
        while len(out) < size:
            out = np.concatenate([out, out * np.uint64(step)])
            step = step * step % 2**64
        return out

    return row(_BASE), row(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all of their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class RangeHash:
    """64-bit hashes of arbitrary ranges of one array of bytes or 64-bit items."""

    def __init__(self, items: np.ndarray):
        size = 1 << max(21, int(len(items)).bit_length())
        self.powers, self.inverse = _powers(size)
        values = _BYTE_VALUES[items] if items.dtype == np.uint8 else mix(items)
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(items)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` items from each position on."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that :class:`RangeHash` gives these words in any text."""
    data = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in data], dtype=np.int64)
    hashed = RangeHash(np.frombuffer(b"".join(data), np.uint8))
    return hashed(np.append(0, ends[:-1]).astype(np.int64), ends) if data else np.zeros(0, np.uint64)


class HashSet:
    """Looks 64-bit hashes up in a fixed set, most misses by one table of bits."""

    def __init__(self, values: np.ndarray, bits: int = 16):
        self.values = np.unique(values)
        self.mask = np.uint64((1 << bits) - 1)
        self.may = np.zeros(1 << bits, bool)
        self.may[self.values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their numbers in it."""
        at = np.flatnonzero(self.may[hashes & self.mask])
        number = np.searchsorted(self.values, hashes[at])
        number[number == len(self.values)] = 0
        hit = self.values[number] == hashes[at] if len(self.values) else np.zeros(len(at), bool)
        return at[hit], number[hit]


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after the other, each followed by one space, and where each begins."""
    lengths = ends - starts + 1
    begins = np.append(0, np.cumsum(lengths))
    out = np.append(data, np.uint8(32))[ragged(starts, lengths)]
    out[begins[1:] - 1] = 32
    return out, begins


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of every range, one range after the other."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, lengths)


def binary_slices(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value per range of the items."""
    ends = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths * items.itemsize, out=ends[1:])
    cut = np.ascontiguousarray(items[ragged(starts, lengths)])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(cut)]).cast(pa.binary())
