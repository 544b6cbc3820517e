"""As-of join: for each event, the value that was in force at its time.

Each change holds until the next one of its key, so an event matches one change at most.  To
find it, an event is compared with its key's changes.  Where these are many, they are numbered
in time and cut into stretches of ``STRETCH``, and events meet only the stretch of their time.
Events move once, to the changes of their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Changes of a key that an event is compared with.
STRETCH = 100


def as_of(events: DataFrame, changes: DataFrame, key: str, at: str, since: str, order: str, value: str) -> DataFrame:
    """``events`` with the latest ``value`` of ``changes`` whose ``since`` is at or before ``at``.

    Of changes at one time the one with the greatest ``order`` counts.  The value is NULL if the
    change holds NULL, or if there is none, or the event has no key or time.
    """
    known = (
        changes.where(F.col(key).isNotNull() & F.col(since).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(since).alias("_since"))
        .agg(F.max(F.struct(F.col(order).alias("order"), F.col(value).alias("value")))["value"].alias(f"{value}_asof"))
    )
    in_time = Window.partitionBy("_key").orderBy("_since")
    number = F.row_number().over(in_time) - 1
    known = known.select("*", F.lead("_since").over(in_time).alias("_until"), number.alias("_number")).withColumn(
        "_stretch", F.floor(F.col("_number") / STRETCH).cast("int")
    ).drop("_number")
    # When the second and later stretches begin: one row per key with more than one.
    begins = known.where("_stretch > 0").groupBy("_key", "_stretch").agg(F.min("_since").alias("_begin"))
    begins = begins.groupBy(F.col("_key").alias("_long")).agg(F.collect_list("_begin").alias("_begins"))
    passed = F.coalesce(F.size(F.filter("_begins", lambda begin: begin <= F.col(at))), F.lit(0))
    # Events that match nothing are spread out.
    nowhere = F.col(key).isNull() | F.col(at).isNull()
    stretch = F.when(nowhere, -1 - F.pmod(F.xxhash64(*events.columns), F.lit(1000)).cast("int")).otherwise(
        F.when(F.col("_begins").isNull(), 0).otherwise(passed)
    )
    placed = events.join(F.broadcast(begins), F.col(key) == F.col("_long"), "left").select(*events.columns, stretch.alias("_at_stretch"))
    in_force = (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return placed.join(known, (F.col(key) == F.col("_key")) & (F.col("_at_stretch") == F.col("_stretch")) & in_force, "left").select(
        *events.columns, f"{value}_asof"
    )
