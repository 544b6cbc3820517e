"""Session helpers: the shared folder for checkpoints and job state.

Long iterative plans and sorted rankings cut their lineage with reliable
checkpoints, and streaming jobs keep their progress next to them.  Both go
under the folder the cluster names in ``spark.checkpoint.dir``; the
library never picks a machine-local temporary folder of its own.

They also keep tasks small (:func:`bound_tasks`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Compressed bytes that a task reads from files or from a shuffle.  Ids compress so well that sorting
#: and grouping them takes up to forty times as much memory.
TASK_BYTES = "16m"

#: What keeps tasks that small.  Adaptive execution joins the partitions of a shuffle but does not split
#: them, so there must be enough of them to begin with.  A key on a tenth of all rows makes one large partition
#: all the same; joins split it if it is over the threshold, which is 256 MB unless set.
TASK_OPTIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
    "spark.sql.files.maxPartitionBytes": TASK_BYTES,
}


def bound_tasks(spark: SparkSession) -> None:
    """Let tasks read ``TASK_BYTES``, not Spark's 128 MB of a file and 64 MB or more of a shuffle.

    Tasks then need no more memory on larger tables; there are more of them.  Options that the
    session already sets stay.
    """
    for option, value in TASK_OPTIONS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job state.

    ``spark.checkpoint.dir`` when the cluster names one, else the folder the
    SparkContext already checkpoints to.  Only when neither is set, a
    ``_checkpoints`` folder inside the session's warehouse folder, which
    every executor can reach because the warehouse tables live there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where later steps must see exactly the same rows and partitions (a
    global ranking) or where an iterative plan would otherwise grow without
    bound.  The rows are written once as Parquet to a new folder under
    :func:`checkpoint_root` and read back, so the plan that follows starts
    from files every executor can reach: a lost executor costs a re-read,
    not a recomputation, and later reads prune columns and push filters.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
