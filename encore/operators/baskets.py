"""Baskets as lists of items, with the very common items in a list of their own.

Work on items that are bought together goes to the task of one item of each set.  If that were a very
common item, its task would get a large part of all baskets.  So such items are told apart first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def basket_lists(baskets: DataFrame, basket: str, item: str, share: float) -> DataFrame:
    """One row per basket: ``b``, its ``rare`` items in ascending order, its ``common`` ones, the least common first.

    An item on more than this ``share`` of the rows is common.  There are fewer than ``1 / share`` of them, so
    the table of them stays small however much the data grows.  Repeated rows and NULLs don't count.
    """
    rows = baskets.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("b"), F.col(item).alias("i"))
    counts = materialize(rows.groupBy("i").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Written on its own, so that Spark sees how small it is.
    common = materialize(counts.where(F.col("n") > share * total))
    # Rows of a basket mostly stand together; moved like that they take less room than lists.
    marked = rows.join(common, "i", "left").repartition("b")
    listed = F.col("n").isNotNull()
    return marked.groupBy("b").agg(
        F.sort_array(F.collect_set(F.when(~listed, F.col("i")))).alias("rare"),
        F.sort_array(F.collect_set(F.when(listed, F.struct("n", "i"))))["i"].alias("common"),
    )
