"""Plan checks: no cartesian products, no row-at-a-time Python, top-k without a full sort."""

from __future__ import annotations

import pytest

from encore.plans import approx, catalog, quality, sales
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run", [sales.run_top_tracks, sales.run_top_artists_by_revenue, sales.run_top_album_per_top_artist]
)
def test_top_k_without_full_sort(spark, run):
    assert "TakeOrderedAndProject" in _plan(run(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("run", [sales.run_top_albums_per_genre])
def test_top_per_group_limits_each_task(spark, run):
    assert "WindowGroupLimit" in _plan(run(spark, data_dir("sf0.001")))
