"""Hard negatives against a search through all pairs of small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.hard_negatives import mine_hard_negatives, scored_tiles

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def vectors(seed: int, dims: int) -> list[tuple]:
    """Made-up vectors with few different values, so that many scores tie, and odd rows."""
    rng = random.Random(seed)
    rows = [(i, [rng.randrange(-3, 9) / 8 for _ in range(dims)], rng.choice([0, 0, 0, 1, 2]), "x", None) for i in range(240)]
    rows += [(300, None, 1, "", 1), (400, rows[0][1], None, "", 1), (500, [math.nan] * dims, 0, "", 1), (600, [math.inf] + [0.0] * (dims - 1), 0, "", 1)]
    rows += [(None, rows[1][1], 0, "", 1), (700, [None] * dims, 0, "", 1), (800, [0.5], 0, "", 1), (900, rows[3][1], 7, "", 1), (1000, [], 1, "", 1)]
    return rows


def brute(rows, every, positives, negatives):
    usable = [(i, np.floor(np.array(v, np.float64) * 256).astype(int).tolist(), l) for i, v, l, *_ in rows
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in usable)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            for rank, (n, negative, _) in enumerate(fit, 1):
                yield anchor, positive, rank, negative, -p, -n


@pytest.mark.parametrize("dims, block", [(8, 16_384), (19, 7)])
def test_negatives_equal_a_search_through_all_pairs(spark, dims, block):
    rows = vectors(dims, dims)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 20 == 0, block=block).collect()]
    want = list(brute(rows, 20, 5, 10))
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_scores_are_inner_products():
    rng = np.random.default_rng(5)
    for reach in (1, 200, 2**20):
        rows, anchors = rng.integers(-reach, reach, (1100, 21)), rng.integers(-reach, reach, (300, 21))
        got = np.zeros((1100, 300), np.int64)
        for tile, columns, scores in scored_tiles(rows, anchors):
            got[np.ix_(tile, columns)] = scores
        assert (got == rows @ anchors.T).all()


def test_tables_without_anchors(spark):
    rows = spark.createDataFrame(vectors(1, 4), SCHEMA)
    assert mine_hard_negatives(rows, F.col("id") < 0).count() == 0
    assert mine_hard_negatives(rows.limit(0), F.col("id") % 20 == 0).count() == 0
