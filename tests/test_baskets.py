"""Baskets as lists: very common items apart, few shuffles, sets and pairs unchanged by either."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from encore.operators import baskets, graph, itemsets
from encore.operators.baskets import basket_lists


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: item 0 in most baskets, 1 in many, repeats, NULLs and a planted set."""
    rng = random.Random(8)
    found = [(b, i) for b in range(60) for i in [rng.randrange(2, 30) for _ in range(4)] + [0] * (b % 5 > 0) + [1] * (b % 3 > 0) * 2]
    return found + [(b, i) for b in range(7) for i in (40, 41, 42)] + [(None, 1), (None, None), (3, None), (99, None)]


def test_lists_hold_every_item_once(spark, rows):
    want, lines = {}, Counter(i for b, i in rows if b is not None and i is not None)
    for b, i in rows:
        if b is not None and i is not None:
            want.setdefault(b, set()).add(i)
    got = basket_lists(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 0.1).collect()
    assert len(got) == len(want) and {r.b: {*r.rare, *r.common} for r in got} == want
    assert {i for r in got for i in r.common} == {0, 1} and not any({0, 1} & {*r.rare} for r in got)
    assert all([*r.rare] == sorted(r.rare) and [*r.common] == sorted(r.common, key=lines.get) for r in got)
    assert basket_lists(spark.createDataFrame([(None, 1)], "basket long, item long"), "basket", "item", 0.1).isEmpty()


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_sets_do_not_depend_on_what_is_common(spark, rows, share, monkeypatch):
    monkeypatch.setattr(itemsets, "COMMON_SHARE", share)
    sets = itemsets.frequent_sets(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 4, 3)
    held = {}
    for b, i in rows:
        if b is not None and i is not None:
            held.setdefault(b, set()).add(i)
    count = lambda s: sum({*s} <= items for items in held.values())
    items = sorted({i for h in held.values() for i in h})
    bought = {s: n for size in (3, 4, 5) for h in held.values() for s in combinations(sorted(h), size) if (n := count(s)) >= 4}
    want = {s: n for s, n in bought.items() if not any(count((*s, i)) == n for i in items if i not in s)}
    assert len(want) > 3 and {tuple(r["items"]): r["baskets"] for r in sets.collect()} == want


def test_sets_move_the_rows_once(spark, rows, monkeypatch):
    """One shuffle counts the items, one brings rows to their basket, one its parts to their first item, one compares sets."""
    kept, write = [], baskets.materialize
    monkeypatch.setattr(baskets, "materialize", lambda df: kept.append((df.columns, shuffles(df))) or write(df))
    sets = itemsets.frequent_sets(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 4, 3)
    assert kept == [(["i", "n"], 1), (["i", "n"], 0)] and shuffles(sets) == 3


@pytest.mark.parametrize("share, split_above", [(0.0, 1000), (0.1, 1000), (1.0, 1000), (1.0, 3), (0.1, 2)])
def test_pairs_do_not_depend_on_what_is_common(spark, rows, share, split_above, monkeypatch):
    monkeypatch.setattr(graph, "COMMON_SHARE", share)
    pairs = graph.co_occurrence(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 3, split_above)
    held = {}
    for b, i in rows:
        if b is not None and i is not None:
            held.setdefault(b, set()).add(i)
    want = Counter(p for items in held.values() for p in combinations(sorted(items), 2))
    got = pairs.collect()
    assert len(got) == len({(r.A, r.B) for r in got}) and {(r.A, r.B): r.Baskets for r in got} == {p: n for p, n in want.items() if n >= 3}


def test_pairs_are_made_after_the_shuffle(spark, rows):
    """A list of ids takes much less room in a shuffle than a row for each pair."""
    pairs = graph.co_occurrence(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.find("explode(others") < plan.find("Exchange hashpartitioning(one")
