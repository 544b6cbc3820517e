"""Walk a parent-pointer hierarchy upwards, in parallel for every node.

Each round joins the walks still running with the parent pointers and
extends every walk by one step, so the number of rounds is the depth of the
deepest walk, not the number of nodes.  A walk ends at a node whose parent
is NULL or names no node (a top), or when the next step would revisit a
node of the walk (a cycle).  The state of each round is checkpointed, so
the plan does not grow with the depth and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

TOP = "top"
CYCLE = "cycle"


def walk_up(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Walk from every distinct node up its parents.

    Returns one row per distinct node: ``Node``; ``Chain``, the ids visited
    from the node upwards (the node first, no id twice); ``Outcome``,
    ``'top'`` or ``'cycle'``; and ``Revisit``, the id the walk would have
    visited again (NULL at a top).  A node is a member of a cycle when
    ``Revisit`` is the node itself.
    """
    pointers = nodes.groupBy(F.col(node).alias("_id")).agg(F.min(parent).alias("_up"))
    known = pointers.select(F.col("_id").alias("_up"), F.lit(True).alias("_known"))
    pointers = pointers.join(known, "_up", "left").select(
        "_id", F.when(F.col("_known"), F.col("_up")).alias("_next")
    )
    state = pointers.select(
        F.col("_id").alias("Node"),
        F.col("_id").alias("_cur"),
        F.array(F.col("_id")).alias("Chain"),
    )
    finished: list[DataFrame] = []
    while True:
        stepped = state.join(pointers, F.col("_cur") == F.col("_id"), "left").select(
            "Node",
            "Chain",
            F.col("_next"),
            F.when(F.col("_next").isNull(), F.lit(TOP))
            .when(F.array_contains("Chain", F.col("_next")), F.lit(CYCLE))
            .alias("Outcome"),
        )
        stepped = materialize(stepped)
        finished.append(
            stepped.where(F.col("Outcome").isNotNull()).select(
                "Node", "Chain", "Outcome",
                F.when(F.col("Outcome") == CYCLE, F.col("_next")).alias("Revisit"),
            )
        )
        state = stepped.where(F.col("Outcome").isNull()).select(
            "Node", F.col("_next").alias("_cur"), F.concat("Chain", F.array(F.col("_next"))).alias("Chain")
        )
        if state.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
