"""Remove passages that an earlier document already has.

Texts that may share passages meet in shards (see ``passages``).  Each shard is
indexed once, as an FM-index whose Burrows-Wheeler transform sits in a wavelet
matrix, and all documents' stretches are streamed against it: backward search
gives the matching statistics, the length up to which the words before each
position occur elsewhere, and passages at or above the threshold are reported
with the smallest document id that holds them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.passages import Windows, remove_repeats
from encore.llm.suffix_dedup import joined_texts, runs_of
from encore.llm.suffixes import FMIndex

MIN_WORDS = 13


def indexed_passages(length: int):
    """Compare a shard's texts by backward search for passages of ``length`` words."""

    def compare(texts, copies, first):
        codes, starts, left = joined_texts(texts)
        index = FMIndex(codes, length)
        begins = np.flatnonzero(left >= length)
        matched, low, high = index.match(codes, begins + length, length)
        text = np.searchsorted(starts, index.order, "right") - 1
        ids = first[np.minimum(text, len(first) - 1)]
        smallest = np.zeros(len(codes), np.int64)
        smallest[begins] = first[np.searchsorted(starts, begins, "right") - 1]
        hit = matched == length
        if hit.any():
            edges, which = np.unique(low[hit], return_inverse=True)
            ends = np.zeros(len(edges), np.int64)
            ends[which] = high[hit]
            least = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([edges, ends], 1).ravel())[::2]
            smallest[begins[hit]] = least[which]
        return runs_of(left >= length, smallest, starts)

    return compare


def remove_repeated_passages(docs: DataFrame, length: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """Remove every word covered by ``length`` words that a smaller document id has too.

    Words are what stands between ASCII white space; passages are judged on the
    texts as they came.  A null or empty text gives zero counts and an empty result.
    A null id counts as the largest, and rows with equal ids as one document.
    Returns the columns of ``passages.remove_repeats``.
    """
    # Grams of five words rarely meet by chance, as those of three often do.
    windows = Windows(size=length, gram=max(1, length * 2 // 5), words=True, **limits)
    return remove_repeats(docs, windows, indexed_passages(length), earlier=True, doc_id=doc_id, text=text)


def run_passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words from earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
