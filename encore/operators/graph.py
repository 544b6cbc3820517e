"""Co-occurrence graphs and iterative graph algorithms on DataFrames.

Co-occurrence.  Items that share a basket (tracks or artists on one
invoice) are linked, weighted by the number of shared baskets.  A basket
gives one list per item, of the items after it, and the pairs are made and
counted where the lists of an item meet: in a shuffle, an id in a list takes
much less room than a pair.  Very common items come last in each basket, so
few items are after them, and their lists are dealt out over tasks.  The
lists of a basket of more than ``split_above`` items are quadratic in its
size, so ranges of that many items go to tasks of their own.

Components contract the graph into stars around each component's smallest
vertex (large-star / small-star), writing each round's edges to the
checkpoint folder.  PageRank works on the baskets themselves, without pairs, and
writes the ranks there after each step, so the plan stays short.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.baskets import basket_lists
from encore.session import materialize

#: Items on a larger share of the rows than this count as very common.
COMMON_SHARE = 1e-3

#: Parts into which the baskets of a very common item are dealt.
COMMON_TASKS = 100


def co_occurrence(
    baskets: DataFrame,
    basket: str,
    item: str,
    min_baskets: int = 1,
    split_above: int = 1000,
) -> DataFrame:
    """Pairs of distinct items (A < B) with the number of baskets holding both.

    ``baskets`` holds (basket, item) rows; repeats are ignored.  Only pairs
    in at least ``min_baskets`` baskets are returned.
    """
    lists = basket_lists(baskets, basket, item, COMMON_SHARE).select("b", F.size("rare").alias("rare"), F.concat("rare", "common").alias("items"))
    small = lists.where(F.size("items") <= split_above).withColumn("start", F.lit(1))
    large = lists.where(F.size("items") > split_above).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(split_above)))
    )
    places = small.unionByName(large.repartition("b", "start")).select(
        "*", F.posexplode(F.slice("items", F.col("start"), F.lit(split_above))).alias("at", "one")
    )
    # The baskets of a very common item are dealt out; those of another item meet in one task.
    deal = F.when(F.col("start") + F.col("at") > F.col("rare"), F.pmod(F.xxhash64("b"), F.lit(COMMON_TASKS)))
    after = places.select("one", deal.alias("deal"), F.expr("slice(items, start + at + 1, size(items))").alias("others"))
    pairs = after.where(F.size("others") > 0).repartition("one", "deal").select("one", "deal", F.explode("others").alias("other"))
    counts = pairs.groupBy("one", "deal", "other").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.where(F.col("deal").isNotNull() | (F.col("n") >= min_baskets))
        .groupBy(F.least("one", "other").alias("A"), F.greatest("one", "other").alias("B"))
        .agg(F.sum("n").alias("Baskets"))
        .where(F.col("Baskets") >= min_baskets)
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """Per source: the smallest of itself and its neighbours (a map-side-combined min)."""
    return (
        edges.groupBy("_src")
        .agg(F.min("_dst").alias("_low"))
        .select("_src", F.least(F.col("_src"), F.col("_low")).alias("_m"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex around u."""
    both = edges.unionByName(edges.select(F.col("_dst").alias("_src"), F.col("_src").alias("_dst")))
    return (
        both.join(_min_neighbour(both), "_src")
        .where(F.col("_dst") > F.col("_src"))
        .select(F.col("_dst").alias("_src"), F.col("_m").alias("_dst"))
        .where(F.col("_src") != F.col("_dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("_src", "_dst").alias("_src"), F.least("_src", "_dst").alias("_dst")
    )
    mins = _min_neighbour(down)
    linked = down.join(mins, "_src")
    out = linked.select(F.col("_dst").alias("_src"), F.col("_m").alias("_dst")).unionByName(
        linked.select("_src", F.col("_m").alias("_dst"))
    )
    return out.where(F.col("_src") != F.col("_dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "Vertex") -> DataFrame:
    """Smallest vertex id of each vertex's component.

    Alternating large-star and small-star steps (Kiveris et al., 2014)
    turn every component into a star around its smallest vertex in a
    number of rounds logarithmic in the vertex count, each round a group-by
    minimum and a join over the current edges (linear in the edges, never
    pairs within a neighbourhood).  The edges of each round are written to
    the checkpoint folder; rounds stop when a round changes nothing.
    """
    current = materialize(
        edges.select(F.col("A").alias("_src"), F.col("B").alias("_dst"))
        .where(F.col("_src") != F.col("_dst"))
        .select(F.greatest("_src", "_dst").alias("_src"), F.least("_src", "_dst").alias("_dst"))
        .distinct()
    )
    while True:
        nxt = materialize(_small_star(_large_star(current)))
        same = nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty()
        current = nxt
        if same:
            break
    labels = _min_neighbour(
        current.unionByName(current.select(F.col("_dst").alias("_src"), F.col("_src").alias("_dst")))
    )
    verts = vertices.select(F.col(vertex).alias("_src")).distinct()
    return verts.join(labels, "_src", "left").select(
        F.col("_src").alias(vertex), F.coalesce(F.col("_m"), F.col("_src")).alias("ComponentId")
    )


def basket_pagerank(
    baskets: DataFrame,
    basket: str,
    item: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank of items linked by the number of baskets that hold both.

    ``baskets`` holds distinct (basket, item) rows.  rank(v) = (1-d)/N + d * (sum over
    neighbours u of rank(u) * w(u,v) / W(u) + D/N), where w counts shared baskets, W(u)
    sums u's weights and D is the rank held by items without neighbours.

    No pair is ever built.  An item's W is the sum of (size - 1) over its baskets, and
    what flows into it is, over its baskets, the basket's total of rank/W less its own.  The baskets
    are dealt out once and stay where they are: a step brings them the ranks, adds up
    within each basket, and sends on one sum per item and task.

    With uniform teleport and redistribution the ranks are the solution of the
    same equation without D, divided by its sum.  Starting from equal ranks, each component of
    the graph holds its final share from the first step on, so a few steps settle well-connected
    items.  Raises an error if ``max_rounds`` steps don't get the change below ``tolerance``.
    """
    spark = baskets.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = baskets.select(F.col(basket).alias("_b"), F.col(item).alias("_v"))
    links = rows.repartition(parts, "_b").sortWithinPartitions("_b").persist(StorageLevel.DISK_ONLY)
    within = Window.partitionBy("_b")
    try:
        held = links.select("_v", (F.count(F.lit(1)).over(within) - 1).alias("_others")).groupBy("_v").agg(F.sum("_others").alias("_w"))
        items = materialize(held)
        n = items.count()
        if n == 0:
            return items.select(F.col("_v").alias(item), F.lit(0.0).alias("Rank"))
        teleport = (1.0 - damping) / n
        ranks = items.withColumn("_y", F.lit(1.0 / n))
        for _ in range(max_rounds):
            # Items that are alone in all their baskets give nothing and gain nothing.
            given = ranks.where("_w > 0").select("_v", (F.col("_y") / F.col("_w")).alias("_g"))
            gains = links.join(given, "_v").select("_v", (F.sum("_g").over(within) - F.col("_g")).alias("_f"))
            flow = gains.groupBy("_v").agg(F.sum("_f").alias("_f"))
            gained = F.lit(teleport) + F.lit(damping) * F.coalesce("_f", F.lit(0.0))
            ranks = materialize(ranks.join(flow, "_v", "left").select("_v", "_w", gained.alias("_y"), F.col("_y").alias("_before")))
            change, total = ranks.agg(F.sum(F.abs(F.col("_y") - F.col("_before"))), F.sum("_y")).first()
            if change < tolerance:
                return ranks.select(F.col("_v").alias(item), (F.col("_y") / F.lit(total)).alias("Rank"))
        raise RuntimeError(f"PageRank still changes by {change} after {max_rounds} steps")
    finally:
        links.unpersist()
