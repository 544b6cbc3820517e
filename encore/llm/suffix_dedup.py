"""Remove long byte strings that occur more than once in a corpus.

Texts that may hold equal strings meet in shards (see ``passages``).  A shard
is concatenated and its common prefix lengths are found by breadth-first
backward extension on the Burrows-Wheeler transform, by increasing length up to
the minimum that counts as a repeat.  Neighbours in suffix order whose common
prefix is still open then share at least that many bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.passages import Windows, remove_repeats
from encore.llm.suffixes import shared_prefixes

MIN_BYTES = 200


def joined_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in a row as dense codes: 0 ends the row, 1 follows each text.

    Also returns every text's start and, per position, the codes left in its text.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    codes = np.ones(int(lengths.sum()) + len(texts) + 1, np.int64)
    left = np.zeros(len(codes), np.int64)
    inside = np.ones(len(codes), bool)
    inside[starts + lengths] = False
    inside[-1] = False
    codes[inside] = np.unique(np.concatenate(texts), return_inverse=True)[1] + 2
    codes[-1] = 0
    end = np.repeat(starts + lengths, lengths)
    left[inside] = end - np.flatnonzero(inside)
    return codes, starts, left


def runs_of(flags: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of flagged positions with one value: (text's number, from, to, value)."""
    at = np.flatnonzero(flags)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    text = np.searchsorted(starts, at, "right") - 1
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (values[at[1:]] != values[at[:-1]]) | (np.diff(text) != 0)
    edge = np.flatnonzero(new)
    first, last = at[edge[:-1]], at[edge[1:] - 1]
    text = text[edge[:-1]]
    return text, first - starts[text], last + 1 - starts[text], values[first]


def repeated_strings(length: int):
    """Compare a shard's texts by common prefixes of ``length`` bytes."""

    def compare(texts, copies, first):
        codes, starts, left = joined_texts(texts)
        order, same = shared_prefixes(codes, length)
        group = np.cumsum(~same) - 1
        weight = np.zeros(len(codes), np.int64)
        text = np.searchsorted(starts, order, "right") - 1
        whole = left[order] >= length
        total = np.bincount(group, np.where(whole, copies[text], 0))
        weight[order] = total[group]
        return runs_of((weight > 1) & (left >= length), np.zeros(len(codes), np.int64), starts)

    return compare


def remove_repeated_strings(docs: DataFrame, length: int = MIN_BYTES, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts anywhere else too.

    All copies go, the first included, and strings are judged on the texts as they
    came.  A null or empty text gives zero counts and no bytes.  Rows that repeat as
    a whole count as copies of each other.  Returns the columns of
    ``passages.remove_repeats``; ``kept`` can end inside a UTF-8 character.
    """
    windows = Windows(size=length, gram=max(1, length // 6), words=False, **limits)
    return remove_repeats(docs, windows, repeated_strings(length), earlier=False, doc_id=doc_id, text=text)


def run_suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat in the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "row.doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
