"""Find runs in documents: stretches in which the same words come round again and again.

A run of period ``p`` starting at word ``i`` means that the texts from ``i`` and from
``i + p`` on agree for the run's length less ``p`` words, and agree no further in
either direction: they are a *maximal pair*.  Maximal pairs are read off the tree of
intervals of the suffix array, from the longest common prefixes up.  An interval of
suffixes that share ``n`` words joins the lists of its parts; two positions from
different parts share exactly ``n`` words to the right, and if the words on their
left fall into different classes the pair is maximal.  A pair whose distance is small
enough against ``n`` is a run as it stands, with nothing left to extend.

Only neighbours in a joined list can be a run's start and its first repeat, since an
occurrence between them would give the stretch a smaller period.  So a smaller list is
looked up in the larger one, and no list is compared with itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.suffixes import suffix_order
from encore.llm.textblocks import RangeHash, binary_slices, mix, spaced, text_blocks, word_bounds

MIN_WORDS = 24
MIN_TURNS = 3

RUNS = "array<struct<start: long, length: long, period: long>>"


def document_codes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Dense codes that are equal only for equal words of one document; 0 ends the row."""
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    codes = np.zeros(len(words) + 1, np.int64)
    codes[:-1] = np.unique(mix(words + mix(doc + np.uint64(1))), return_inverse=True)[1] + 1
    return codes


def common_prefixes(codes: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Codes that each suffix shares with the one before it in ``order``; 0 if under ``least``."""
    shared = np.zeros(len(order), np.int64)
    hashed = RangeHash(codes.astype(np.uint64))
    grams = hashed.grams(least)
    one, two = order[:-1], order[1:]
    both = np.flatnonzero(np.maximum(one, two) < len(grams))
    at = both[grams[one[both]] == grams[two[both]]]
    one, two = one[at], two[at]
    length = np.full(len(at), least)
    room = len(codes) - np.maximum(one, two)
    for bit in reversed(range(int(room.max(initial=1)).bit_length())):
        longer = length + (1 << bit)
        live = np.flatnonzero(longer <= room)
        same = hashed(one[live], one[live] + longer[live]) == hashed(two[live], two[live] + longer[live])
        length[live[same]] = longer[live[same]]
    shared[at + 1] = length
    return shared


def near_maximal_pairs(
    order: list[int], shared: list[int], left: list[int], wanted: Callable[[int, int], bool]
) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (first, distance, common length) of neighbours in the intervals of one
    stretch of the suffix array; ``wanted`` judges distance and length.

    ``shared[k]`` belongs to ``order[k - 1]`` and ``order[k]``; ``left`` is the class of the word
    before each position.
    """

    def join(members: list[int], others: list[int], length: int) -> list[int]:
        if len(members) < len(others):
            members, others = others, members
        for position in others:
            place = bisect_left(members, position)
            for near in members[max(0, place - 1) : place + 1]:
                if left[near] != left[position] and wanted(abs(near - position), length):
                    found.append((min(near, position), abs(near - position), length))
        for position in others:
            insort(members, position)
        return members

    found: list[tuple[int, int, int]] = []
    intervals: list[tuple[int, list[int]]] = []  # open ones: shared length, positions so far
    part = [order[0]]
    for position, length in zip(order[1:] + [-1], shared[1:] + [0]):
        while intervals and intervals[-1][0] >= length:
            depth, members = intervals.pop()
            part = join(members, part, depth)
            if depth == length:
                break
        intervals.append((length, part))
        part = [position]
    return iter(found)


def find_runs(codes: np.ndarray, min_words: int, min_turns: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a row of codes, by start, then period."""
    # No run has a smaller overlap with itself, whatever its period.
    least = max(1, -(-min_words * (min_turns - 1) // min_turns))
    order = suffix_order(codes, len(codes))
    shared = common_prefixes(codes, order, least)
    left = codes[np.arange(-1, len(codes) - 1)].tolist()
    alike = np.concatenate([[False], shared[1:] > 0, [False]])
    edges = np.flatnonzero(alike[1:] != alike[:-1])
    wanted = lambda period, length: period * (min_turns - 1) <= length and period + length >= min_words
    periods: dict[tuple[int, int], int] = {}
    for first, last in edges.reshape(-1, 2):
        part = slice(first, last + 1)
        for start, period, length in near_maximal_pairs(order[part].tolist(), shared[part].tolist(), left, wanted):
            stretch = (start, length + period)
            periods[stretch] = min(period, periods.get(stretch, period))
    runs = sorted((start, period, length) for (start, length), period in periods.items())
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(min_words: int, min_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, ends = word_bounds(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            runs = find_runs(document_codes(RangeHash(data)(starts, ends), bounds), min_words, min_turns)
            doc = np.searchsorted(bounds, runs[:, 0], "right") - 1
            repeats = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeats)[:-1] == 0
            out, begins = spaced(data, starts[kept], ends[kept])
            cuts = begins[np.append(0, np.cumsum(kept))[bounds]]
            per_doc = np.searchsorted(doc, np.arange(len(bounds))).astype(np.int32)
            values = [runs[:, 0] - bounds[doc], runs[:, 1], runs[:, 2]]
            listed = pa.ListArray.from_arrays(per_doc, pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"]))
            text = binary_slices(out, cuts[:-1], np.maximum(np.diff(cuts) - 1, 0))
            yield pa.RecordBatch.from_arrays([rows.column("row"), np.diff(bounds), listed, text], ["row", "n_words", "runs", "kept"])

    return run


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS, text: str = "text") -> DataFrame:
    """All runs of every document, and its words with each run cut to its first turn.

    A run has a smallest period, at least ``min_turns`` turns and ``min_words`` words, and no
    neighbouring word continues it.  Words stand between ASCII white space; runs never cross
    documents.  Returns the input row as the struct ``row`` (so no column name can clash),
    ``n_words``, ``runs`` (start, length and period in words, by start, then period) and
    ``kept``, the UTF-8 bytes of the words left, joined by one space.  A null or empty
    text has no words and no runs; repeated rows are judged one by one.  A document is
    worked on as a whole, so a task needs memory for about 200 times its longest text.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(columns, F.col(f"`{text}`").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_collapse(min_words, min_turns), f"row {kind}, n_words long, runs {RUNS}, kept binary")


def strongest_run(runs: Column) -> Column:
    """The run with the most turns; of equals the first, then the one with the smallest period."""
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
    )
    return F.array_min(ranked)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One line per document: how many runs it has, the strongest, and digests of the whole result."""
    found = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
