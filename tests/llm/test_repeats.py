"""Repeated strings and passages against plain Python over small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import passages
from encore.llm.passage_dedup import remove_repeated_passages
from encore.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, route string, row int"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["da", "ro", "mi", "été", "sol", "la", "ti", "x"]) + rng.choice(["", "n", "k", "ß"]) + str(rng.randrange(9))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(25)
    rows = [text(rng.randrange(1, 60)) for _ in range(30)]
    rows += [f"{text(5)} {shared}\n{text(9)}" for _ in range(12)]
    base = text(80).split(" ")
    for _ in range(10):
        near = list(base)
        near[rng.randrange(80)] = word()
        rows.append(" ".join(near))
    rows += [rows[3]] * 3 + ["", None, "a" * 150, "ab" * 90, " \n ", "la la " * 40]
    rng.shuffle(rows)
    out = [(i, t, "x", i) for i, t in enumerate(rows)]
    return out + [out[5], (None, shared, None, None), (None, shared + " end", None, None)]


def brute_strings(rows, n):
    where = defaultdict(int)
    texts = [(r[1] or "").encode() for r in rows]
    for t in texts:
        for i in range(len(t) - n + 1):
            where[t[i : i + n]] += 1
    for r, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - n + 1):
            if where[t[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        yield r[0], len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


def brute_passages(rows, n):
    first = {}
    big = 2**63 - 1
    rank = lambda r: big if r[0] is None else r[0]
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    for r, t in zip(rows, texts):
        for i in range(len(t) - n + 1):
            key = tuple(t[i : i + n])
            first[key] = min(first.get(key, big), rank(r))
    for r, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - n + 1):
            if first[tuple(t[i : i + n])] < rank(r):
                gone[i : i + n] = [True] * n
        yield r[0], len(t), sum(gone), hashlib.sha256(" ".join(w for w, g in zip(t, gone) if not g).encode()).hexdigest()


def digest(kept):
    return hashlib.sha256(bytes(kept)).hexdigest()


@pytest.mark.parametrize("crowd", [16_384, 3])
def test_repeated_strings(spark, crowd):
    rows = corpus(1)
    out = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), 40, crowd=crowd, shard_bytes=2000).collect()
    got = [(r.row.doc_id, r.n_items, r.n_removed, r.n_spans, digest(r.kept)) for r in out]
    assert sorted(got, key=str) == sorted(brute_strings(rows, 40), key=str)


@pytest.mark.parametrize("crowd", [16_384, 3])
def test_repeated_passages(spark, crowd):
    rows = corpus(2)
    out = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 6, crowd=crowd, shard_bytes=4000).collect()
    got = [(r.row.doc_id, r.n_items, r.n_removed, digest(r.kept)) for r in out]
    assert sorted(got, key=str) == sorted(brute_passages(rows, 6), key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_strings(none).count() == 0
    assert remove_repeated_passages(none).count() == 0


def test_thousands_of_equal_rows(spark):
    """Made-up copies that share a null id and a text cost one row each, not one row per pair."""
    text = " ".join(f"w{i}" for i in range(60))
    copies = spark.range(10_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    other = spark.createDataFrame([(1, text + " end")], "doc_id long, text string")
    strings = remove_repeated_strings(copies.unionByName(other), 40).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, strings)) == [(len(text), 10_001)]
    passages = remove_repeated_passages(copies.unionByName(other), 6).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, passages)) == [(0, 1), (60, 10_000)]


def test_stretches_in_parts(monkeypatch):
    """Sorted made-up stretches give the same however they are divided; only long routes stay unsettled."""
    rng = np.random.default_rng(1)

    def judge(rows, size, held):
        monkeypatch.setattr(passages, "HELD_ROWS", held)
        parts = [np.ascontiguousarray(rows[:, i : i + size]) for i in range(0, rows.shape[1], size)]
        batches = [pa.RecordBatch.from_arrays(list(p), ["route", "content", "id", "mark", "place"]) for p in parts]
        return pa.Table.from_batches(list(passages._on_shared_routes(iter(batches))))

    for _ in range(200):
        n = int(rng.integers(1, 60))
        place = rng.integers(0, 3, n) << 32 | rng.integers(1, 3, n) << 1 | (rng.random(n) < 0.1)
        rows = np.stack([rng.integers(0, k, n) for k in (6, 3, 4, 2)] + [place]).astype(np.int64)
        rows = rows[:, np.lexsort(rows[::-1])]
        whole, size = judge(rows, 1000, 1000), int(rng.integers(1, 9))
        assert whole == judge(rows, size, 1000)
        cut = judge(rows, size, 2)
        assert whole.drop(["first", "settled"]) == cut.drop(["first", "settled"])
        assert all(a or not b for a, b in zip(whole["settled"].to_pylist(), cut["settled"].to_pylist()))
