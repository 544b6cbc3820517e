"""Optimal division of a series into runs of one level."""

from __future__ import annotations

import numpy as np


def level_runs(values: np.ndarray, shortest: int, weight: float = 2.0) -> list[tuple[int, int]]:
    """Start and end of the runs with the least squared error plus a penalty for each run.

    The penalty is ``weight`` * ln(n) times half the mean squared step between neighbours, the noise
    of the series.  Runs have at least ``shortest`` values, if there are enough for two.  Of equal
    results the one with the fewest runs wins.  Exact, by dynamic programming over the last run's start.
    """
    size = len(values)
    noise = float(np.mean(np.diff(values) ** 2) / 2) if size > 1 else 0.0
    penalty = weight * np.log(size) * noise
    shifted = values - values.mean()
    sums, squares = np.append(0, np.cumsum(shifted)), np.append(0, np.cumsum(shifted**2))
    slack = 1e-12 * max(1.0, float(squares[-1]))
    best, runs, last = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    best[0] = 0.0
    for end in range(min(shortest, size), size + 1):
        starts = np.arange(0, max(1, end - shortest + 1))
        error = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(error, 0.0) + penalty
        equal = np.flatnonzero(total <= total.min() + slack)
        pick = equal[np.argmin(runs[equal])]
        best[end], runs[end], last[end] = total[pick], runs[starts[pick]] + 1, starts[pick]
    out, end = [], size
    while end > 0:
        out.append((int(last[end]), end))
        end = int(last[end])
    return out[::-1]
