"""Closed frequent itemsets: sets of items that many baskets hold in full and that can't grow.

Each set is looked for where its first item is, in an order that puts the very common items last: a task
gets the baskets with that item, cut down to the items after it.  A very common item has few or no items after
it, so it brings no large group of baskets to any task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.baskets import basket_lists

#: Items on a larger share of the rows than this are put last, the most common one at the very end.
COMMON_SHARE = 1e-4

_FOUND = pa.schema({"items": pa.list_(pa.int64()), "baskets": pa.int64(), "mark": pa.int64()})


def closed_sets(baskets: list[list[int]], least: int) -> Iterator[tuple[frozenset[int], int]]:
    """Closed sets of the items that at least ``least`` baskets share, with those baskets as bits."""
    # Most items are in too few of the baskets; they get no bits.
    holders = {i: 0 for i, n in Counter(chain.from_iterable(baskets)).items() if n >= least}
    for number, basket in enumerate(baskets):
        for item in basket:
            if item in holders:
                holders[item] |= 1 << number
    items = sorted(holders.items())
    open_ = [((1 << len(baskets)) - 1, -1)]
    while open_:
        bits, after = open_.pop()
        shared = frozenset(i for i, own in items if own & bits == bits)
        yield shared, bits
        for place in range(after + 1, len(items)):
            item, own = items[place]
            common = own & bits
            if item in shared or common.bit_count() < least:
                continue
            # Each closed set is reached once: from where no earlier item joins along with this one.
            if not any(own & common == common and i not in shared for i, own in items[:place]):
                open_.append((common, place))


def _mine(least: int, size: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        # In most groups too few items are in enough baskets to make up a set.
        _, holders = np.unique(pc.list_flatten(table["others"]).to_numpy(), return_counts=True)
        if np.count_nonzero(holders >= least) < size - 1:
            return _FOUND.empty_table()
        first = table["first"][0].as_py()
        names = table["name"].to_pylist()
        found = [(sorted([first, *items]), bits) for items, bits in closed_sets(table["others"].to_pylist(), least) if len(items) + 1 >= size]
        marks = [[names[i] for i in range(len(names)) if bits >> i & 1] for _, bits in found]
        # The sum of the baskets' random names stands for the set of baskets.
        mark = [sum(m) % 2**63 for m in marks]
        return pa.table({"items": [s for s, _ in found], "baskets": [len(m) for m in marks], "mark": mark}, _FOUND)

    return run


def frequent_sets(baskets: DataFrame, basket: str, item: str, least: int, size: int) -> DataFrame:
    """Sets of ``size`` or more items (whole numbers) that ``least`` baskets hold and that can't grow.

    Returns ``items``, sorted, and ``baskets``, their number.  Repeated rows and NULLs don't count.
    """
    lists = basket_lists(baskets, basket, item, COMMON_SHARE)
    whole = lists.select("b", F.concat("rare", "common").alias("items")).where(F.size("items") >= size)
    # Every item of a basket but the last ones, with the items after it.
    parts = whole.select(F.xxhash64("b").alias("name"), F.posexplode("items").alias("at", "first"), "items").select(
        "name", "first", F.expr("slice(items, at + 2, size(items))").alias("others")
    ).where(F.size("others") >= size - 1)
    found = parts.groupBy("first").applyInArrow(_mine(least, size), "items array<long>, baskets long, mark long")
    # A set whose baskets share an earlier item too was found there in full.
    return found.where(F.col("baskets") >= least).groupBy("baskets", "mark").agg(F.max_by("items", F.size("items")).alias("items")).select("items", "baskets")
