"""Suffix orders, Burrows-Wheeler search and FM-indexes over integer sequences.

Everything here works on one shard of text at a time, in numpy: thousands of
strings advance together, one symbol per step.
"""

from __future__ import annotations

import numpy as np

from encore.llm.textblocks import ragged


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` codes.

    Prefix doubling: each pass multiplies the sorted depth by as many ranks as fit
    into 63 bits and touches only the suffixes that are still tied.  The last code
    must be smaller than all others.
    """
    size = len(codes)
    rank_bits = (size + 1).bit_length()
    parts = 63 // rank_bits
    bits = max(1, int(codes.max()).bit_length())
    reach = max(1, 63 // bits)
    padded = np.zeros(size + reach, np.uint64)
    padded[:size] = codes
    key = np.zeros(size, np.uint64)
    for i in range(reach):
        key = (key << np.uint64(bits)) | padded[i : i + size]
    order = np.argsort(key)
    key = key[order]
    fresh = np.ones(size + 1, bool)
    fresh[1:size] = key[1:] != key[:-1]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh[:size], np.arange(size), 0))
    slots = np.flatnonzero(~(fresh[:-1] & fresh[1:]))
    follow = np.zeros(size + 1, np.int64)  # 0 past the end, else 1 + rank
    while reach < depth and len(slots):
        follow[:size] = rank + 1
        at = order[slots]
        key = rank[at]
        for part in range(1, parts):
            key = (key << rank_bits) | follow[np.minimum(at + part * reach, size)]
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[slots] = at
        fresh = np.ones(len(slots) + 1, bool)
        fresh[1:-1] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(fresh[:-1], slots, 0))
        slots = slots[~(fresh[:-1] & fresh[1:])]
        reach *= parts
    return order


def shared_prefixes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and where neighbours in it share ``length`` codes or more.

    Common prefix lengths are derived by increasing value, breadth first: an
    interval of suffixes that start with some string is extended backwards, by
    the Burrows-Wheeler transform, to the intervals of that string with one more
    code in front.  An interval whose right border is new settles the prefix
    length there.  The search stops at ``length``; borders still open then are
    the wanted ones.  The last code must be smaller than all others.
    """
    size = len(codes)
    order = suffix_order(codes, length + 1)
    slot = np.empty(size, np.int64)
    slot[order] = np.arange(size)
    back = slot[order - 1]  # where each suffix goes with the code before it put in front
    first = codes[order]
    settled = np.zeros(size + 1, bool)
    settled[[0, size]] = True
    owner = np.zeros(size, np.int32)
    touched = np.zeros(size, bool)
    low, high = np.zeros(1, np.int64), np.full(1, size, np.int64)
    for _ in range(length):
        sizes = high - low
        to = back[ragged(low, sizes)]
        owner[to] = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        if len(to) * 40 > size:
            touched[to] = True
            to = np.flatnonzero(touched)
            touched[to] = False
        else:
            to = np.sort(to)
        ends = np.ones(len(to), bool)
        ends[:-1] = (np.diff(to) != 1) | (np.diff(owner[to]) != 0) | (first[to[1:]] != first[to[:-1]])
        last = np.flatnonzero(ends)
        low = to[np.append(0, last[:-1] + 1)]
        high = to[last] + 1
        new = ~settled[high]
        low, high = low[new], high[new]
        settled[high] = True
        if not len(low):
            break
    return order, ~settled[:size]


class FMIndex:
    """A text index for backward search: the Burrows-Wheeler transform in a wavelet matrix.

    ``depth`` bounds the length of the strings that can be searched.  The last
    code of the text must be smaller than all others.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        self.order = suffix_order(codes, depth + 1)
        self.before = np.searchsorted(codes[self.order], np.arange(int(codes.max()) + 2))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = codes[self.order - 1]
        for bit in reversed(range(max(1, int(codes.max()).bit_length()))):
            ones = (row >> bit) & 1
            rank = np.zeros(len(row) + 1, np.int32)
            np.cumsum(ones, out=rank[1:])
            zeros = len(row) - int(rank[-1])
            self.levels.append((bit, rank, zeros))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def count_before(self, code: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot range start of ``code`` in the last level, and where ``position`` maps to."""
        start = np.zeros(len(code), np.int64)
        for bit, rank, zeros in self.levels:
            one = ((code >> bit) & 1).astype(bool)
            at, begin = rank[position], rank[start]
            position = np.where(one, zeros + at, position - at)
            start = np.where(one, zeros + begin, start - begin)
        return start, position

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the strings with ``code`` put in front of those of ``low`` to ``high``."""
        start, both = self.count_before(np.concatenate([code, code]), np.concatenate([low, high]))
        both = both - start + np.concatenate([self.before[code]] * 2)
        return both[: len(code)], both[len(code) :]

    def match(self, codes: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics up to ``length``: how far the text before each end occurs
        here more than once, and the interval of suffixes that start with that much of it.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order), np.int64)
        matched = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        for step in range(1, length + 1):
            below, above = self.extend(codes[ends[live] - step], low[live], high[live])
            more = above - below >= 2
            live = live[more]
            low[live], high[live], matched[live] = below[more], above[more], step
            if not len(live):
                break
        return matched, low, high
