"""Hierarchy, co-purchase graph and sketch queries against brute-force versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from encore.plans import approx, staff
from tests.conftest import data_dir, duck_for


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_rows_of_a_very_common_item_are_split_over_tasks(spark):
    from encore.operators.graph import co_occurrence

    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
    }
    before = {name: spark.conf.get(name, None) for name in options}
    # Every basket holds item 0 and one of 40 others.
    df = spark.range(40_000).selectExpr("id as b", "explode(array(0, 1 + id % 40)) as i")
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        pairs = co_occurrence(df, "b", "i", min_baskets=2)
        got = sorted(tuple(r) for r in pairs.collect())
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert got == [(0, i, 1000) for i in range(1, 41)]
    assert "skew=true" in plan


def test_copurchase_pairs_split_large_baskets(spark):
    # A made-up basket of 40 items, split over a grid of cells.
    from encore.operators.graph import co_occurrence

    rows = [(1, i) for i in range(40)] + [(2, i) for i in range(0, 40, 3)] + [(3, 5), (3, 7)]
    df = spark.createDataFrame(rows, "b long, i long")
    got = {(r["A"], r["B"]): r["Baskets"] for r in co_occurrence(df, "b", "i", split_above=7).collect()}
    want = Counter()
    baskets = defaultdict(set)
    for b, i in rows:
        baskets[b].add(i)
    for items in baskets.values():
        for a, c in combinations(sorted(items), 2):
            want[(a, c)] += 1
    assert got == dict(want)


def _reporting(rows):
    parent = {}
    for e, p in rows:
        parent[e] = p
    out = {}
    for e in parent:
        chain, cur = [e], e
        while True:
            nxt = parent.get(cur)
            if nxt is None or nxt not in parent:
                out[e] = (len(chain) - 1, chain[-1], ">".join(str(x) for x in reversed(chain)))
                break
            if nxt in chain:
                out[e] = (None, None, None)
                break
            chain.append(nxt)
            cur = nxt
    return out


def test_reporting_chain_with_cycle(spark):
    # Made-up staff: 1 is the top, 4 reports to an unknown id, 6-7-8 form a
    # cycle and 9 reports into it.
    rows = [(1, None), (2, 1), (3, 2), (3, 2), (4, 99), (5, 4), (6, 7), (7, 8), (8, 6), (9, 6)]
    emp = spark.createDataFrame(rows, "EmployeeId long, ReportsTo long")
    got = {r["EmployeeId"]: (r["Depth"], r["TopId"], r["Path"]) for r in staff.employee_reporting_chain(emp).collect()}
    assert got == _reporting(rows)


def test_reporting_chain_on_tables(spark):
    root = data_dir("odd")
    rows = [(r["EmployeeId"], r["ReportsTo"]) for r in spark.read.parquet(f"{root}/employee.parquet").collect()]
    got = {r["EmployeeId"]: (r["Depth"], r["TopId"], r["Path"]) for r in staff.run_employee_reporting_chain(spark, root).collect()}
    assert got == _reporting(rows)


def test_manager_tree_sums_subtrees(spark):
    root = data_dir()
    tree = {r["EmployeeId"]: r for r in staff.run_sales_by_manager_tree(spark, root).collect()}
    emp = {r["EmployeeId"]: r["ReportsTo"] for r in spark.read.parquet(f"{root}/employee.parquet").collect()}
    for e in emp:
        below = [u for u in emp if u != e and e in _ancestors(u, emp)]
        want = tree[e]["DirectRevenue"] + sum(tree[u]["DirectRevenue"] for u in below)
        assert tree[e]["TreeRevenue"] == pytest.approx(want, rel=1e-9, abs=1e-6)


def _ancestors(u, parent):
    seen, cur = [], parent.get(u)
    while cur is not None and cur in parent and cur not in seen and cur != u:
        seen.append(cur)
        cur = parent.get(cur)
    return seen


def _artist_graph(spark, root):
    con = duck_for(root)
    baskets = con.execute(
        """SELECT DISTINCT l.InvoiceId, al.ArtistId FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
           JOIN album al ON t.AlbumId = al.AlbumId WHERE l.InvoiceId IS NOT NULL AND al.ArtistId IS NOT NULL"""
    ).fetchall()
    per_inv = defaultdict(set)
    for inv, art in baskets:
        per_inv[inv].add(art)
    w = Counter()
    for arts in per_inv.values():
        for a, b in combinations(sorted(arts), 2):
            w[(a, b)] += 1
    verts = sorted({a for _, a in baskets})
    return verts, w


def test_pagerank_step_reads_the_baskets_once(spark, monkeypatch):
    from encore.operators import graph

    plans, write = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df))
    baskets = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (3, 3), (4, 4)], "b long, v long")
    ranks = {r.v: r.Rank for r in graph.basket_pagerank(baskets, "b", "v").collect()}
    assert ranks[1] == pytest.approx(ranks[2]) == pytest.approx(ranks[3]) and ranks[4] < ranks[1]
    assert plans[-1].count("InMemoryRelation [_b#") == 1


def test_approx_distinct_within_bounds(spark):
    root = data_dir()
    exact = dict(duck_for(root).execute(
        "SELECT BillingCountry, COUNT(DISTINCT CustomerId) FROM invoice GROUP BY 1").fetchall())
    got = {r["Country"]: r["ApproxCustomers"] for r in approx.run_approx_customers_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) == (v == 0)
        assert abs(got[k] - v) <= 0.1 * v


def test_approx_quantiles_within_rank_error(spark):
    root = data_dir()
    rows = duck_for(root).execute(
        "SELECT g.Name, t.Milliseconds FROM track t JOIN genre g ON t.GenreId = g.GenreId WHERE t.Milliseconds IS NOT NULL"
    ).fetchall()
    per = defaultdict(list)
    for g, ms in rows:
        per[g].append(ms)
    got = {r["Genre"]: r for r in approx.run_approx_track_length_quantiles(spark, root).collect()}
    assert set(got) == set(per)
    for g, vals in per.items():
        n = len(vals)
        assert got[g]["Tracks"] == n
        for q, col in ((0.5, "P50Milliseconds"), (0.9, "P90Milliseconds")):
            v = got[g][col]
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = duck_for(root).execute(
        "SELECT TrackId, SUM(Quantity) FROM invoice_line WHERE TrackId IS NOT NULL AND Quantity IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["TrackId"]: r["ApproxUnits"] for r in approx.run_approx_heavy_hitter_tracks(spark, root).collect()}
    for t, units in exact.items():
        if units > 0.01 * n:
            assert t in got
        if units < 0.009 * n:
            assert t not in got
    for t, v in got.items():
        assert abs(v - exact[t]) <= 0.001 * n


def test_heavy_hitters_with_small_summaries(spark):
    from encore.operators.sketches import misra_gries

    # Made-up weights: key 1 is heavy, the rest is spread thin.
    rows = [(1, 50)] * 20 + [(k, 1) for k in range(2, 3000)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(4)
    est = {r["k"]: r["Estimate"] for r in misra_gries(df, "k", "w", 99).collect()}
    total = sum(w for _, w in rows)
    assert 1000 - total / 100 <= est[1] <= 1000


def test_deep_chain_and_cycle(spark):
    # Made-up staff: a chain of 60 levels under employee 1, and a three-cycle
    # with a branch hanging off it.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 61)] + [(100, 101), (101, 102), (102, 100), (103, 100)]
    emp = spark.createDataFrame(rows, "EmployeeId long, ReportsTo long")
    got = {r["EmployeeId"]: (r["Depth"], r["TopId"], r["Path"]) for r in staff.employee_reporting_chain(emp).collect()}
    assert got == _reporting(rows)
    assert got[60][0] == 59


def test_components_on_a_long_path(spark):
    from encore.operators.graph import connected_components

    # Made-up graph: a path 40..1 (long diameter) and a separate pair.
    edges = [(i, i + 1) for i in range(1, 40)] + [(200, 201)]
    verts = spark.createDataFrame([(v,) for v in list(range(1, 41)) + [200, 201, 300]], "Vertex long")
    links = spark.createDataFrame(edges, "A long, B long")
    got = {r["Vertex"]: r["ComponentId"] for r in connected_components(verts, links).collect()}
    assert got == {**{v: 1 for v in range(1, 41)}, 200: 200, 201: 200, 300: 300}
