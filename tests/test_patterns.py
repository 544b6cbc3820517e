"""Bundles, sequences, levels, survival and sketches against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from encore.operators.itemsets import frequent_sets
from encore.operators.segments import level_runs
from encore.plans import discovery, lifetimes, maintained
from encore.sources.landing import accepted_rows
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("least, size", [(3, 3), (2, 2), (4, 1)])
def test_frequent_sets_equal_all_intersections(spark, least, size):
    """Made-up baskets with a planted set and one item in most of them."""
    rng = random.Random(least)
    baskets = {b: {rng.randrange(12) for _ in range(rng.randrange(1, 7))} | ({0} if rng.random() < 0.7 else set()) for b in range(45)}
    for b in range(5):
        baskets[b] |= set(range(20, 31))
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(None, 1), (3, None), (0, 20)]
    got = frequent_sets(spark.createDataFrame(rows, "b long, i long"), "b", "i", least, size).collect()
    closed, fresh = set(), {frozenset(x) for x in baskets.values()}
    while fresh:
        closed |= fresh
        fresh = {a & frozenset(b) for a in fresh for b in baskets.values()} - closed
    count = lambda s: sum(s <= b for b in baskets.values())
    want = sorted((sorted(s), count(s)) for s in closed if len(s) >= size and count(s) >= least)
    assert len(want) > 3 and sorted((list(r["items"]), r["baskets"]) for r in got) == want


def test_genre_sequences_equal_a_full_count(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(c, start + dt.timedelta(days=rng.randrange(9)), rng.choice("ABCDE")) for c in range(40) for _ in range(rng.randrange(3, 9))]
    got = discovery.genre_sequences(spark.createDataFrame(rows, "CustomerId long, InvoiceDate timestamp_ntz, Genre string"), 0.1).collect()
    first = defaultdict(dict)
    for c, day, genre in rows:
        first[c][genre] = min(day, first[c].get(genre, day))
    want = {}
    for length in range(2, 6):
        for order in itertools.permutations("ABCDE", length):
            n = sum(all(g in f for g in order) and all(f[a] < f[b] for a, b in zip(order, order[1:])) for f in first.values())
            if n / len(first) >= 0.1:
                want[order] = n
    assert len(want) > 10 and {tuple(r.Genres): r.Customers for r in got} == want


def test_genre_sequences_keep_numbers_only(spark, monkeypatch):
    """The rows of each round are many, so they carry no names or dates."""
    kept, write = [], discovery.materialize
    monkeypatch.setattr(discovery, "materialize", lambda df: kept.append(dict(df.dtypes)) or write(df))
    rows = [(c, dt.datetime(2024, 1, day), genre) for c in range(3) for day, genre in ((1, "A"), (2, "B"), (2, "C"), (3, "D"))]
    got = discovery.genre_sequences(spark.createDataFrame(rows, "CustomerId long, InvoiceDate timestamp_ntz, Genre string"), 0.5).collect()
    assert {"".join(r.Genres): r.Customers for r in got} == dict.fromkeys(("AB", "AC", "AD", "BD", "CD", "ABD", "ACD"), 3)
    rounds = [k for k in kept if "rest" in k]
    assert len(rounds) > 2 and all(k["rest"] == "array<bigint>" for k in rounds)


def test_levels_equal_a_search_through_all_divisions():
    rng = np.random.default_rng(6)
    for case in range(60):
        size = int(rng.integers(1, 15))
        values = np.round(rng.normal(0, 1, size) + 6 * (np.arange(size) > rng.integers(0, size)), 1) if case % 4 else np.full(size, 3.0)
        noise = np.mean(np.diff(values) ** 2) / 2 if size > 1 else 0.0
        options = []
        for inner in range(4):
            for cuts in itertools.combinations(range(1, size), inner):
                runs = list(zip((0, *cuts), (*cuts, size)))
                if inner == 0 or min(b - a for a, b in runs) >= 3:
                    cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in runs) + len(runs) * 2 * np.log(size) * noise
                    options.append((round(cost, 7), len(runs), runs))
        got = level_runs(values, 3)
        assert (round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in got) + len(got) * 2 * np.log(size) * noise, 7), len(got)) == min(options)[:2]


def test_planted_level_is_found(spark):
    """Made-up invoices: 30 quiet weeks, then 20 strong ones, with an empty week in between."""
    monday = dt.datetime(2024, 1, 1)
    rows = [(monday + dt.timedelta(weeks=w, days=w % 7), "NO", 10.0 + w % 2 + (50 if w >= 30 else 0)) for w in range(50) if w != 12]
    rows += [(None, "NO", 9.0), (monday, None, 9.0), (monday, "SE", None)]
    got = maintained.revenue_change_points(spark.createDataFrame(rows, "InvoiceDate timestamp_ntz, BillingCountry string, Total double")).collect()
    week = lambda n: (monday + dt.timedelta(weeks=n)).date()
    assert sorted(tuple(r)[:3] for r in got) == [("NO", week(0), week(29)), ("NO", week(30), week(49)), ("SE", week(0), week(0))]
    assert {r.Country: r.MeanRevenue for r in got}["SE"] == 0.0


def test_survival(spark, duck):
    assert_matches_sql(lifetimes.run_customer_survival(spark, data_dir()), duck, lifetimes.CUSTOMER_SURVIVAL_SQL)


def test_overlap_is_estimated_from_stored_sketches(spark, duck):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in discovery.run_customer_overlap_sketches(spark, data_dir()).collect()}
    want = {r[:3]: r[3:] for r in duck.execute(discovery.CUSTOMER_OVERLAP_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (a, b, either, both) in want.items():
        for estimate, exact in zip(got[key], (a, b, either)):
            assert abs(estimate - exact) <= 0.1 * exact
        assert abs(got[key][3] - both) <= 0.1 * either
