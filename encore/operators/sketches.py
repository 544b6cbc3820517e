"""Bounded-memory frequency sketches.

Heavy hitters use a weighted Misra-Gries summary.  Each partition streams
its rows in Arrow batches through a summary of at most ``counters``
entries: a batch's weights are added in, and whenever the summary grows
past ``counters`` entries, the (counters+1)-th largest count is subtracted
from every entry and entries that drop to zero or below are removed.  A
key's summary count then under-estimates its true weight in the partition
by at most W_p / (counters + 1), W_p being the partition's total weight.
Summing the partition summaries per key (a small shuffle, at most
``counters`` rows per partition) gives estimates that under-estimate by at
most W / (counters + 1) overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _summarize(key: str, weight: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            summary = summary.add(batch.groupby(key)[weight].sum(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({key: summary.index.astype("int64"), "_estimate": summary.values.astype("int64")})

    return run


def misra_gries(df: DataFrame, key: str, weight: str, counters: int) -> DataFrame:
    """(key, Estimate) for the keys the summaries keep; estimates are low by at
    most total weight / (counters + 1)."""
    schema = StructType([StructField(key, LongType()), StructField("_estimate", LongType())])
    rows = df.where(F.col(key).isNotNull() & F.col(weight).isNotNull()).select(
        F.col(key).cast("long").alias(key), F.col(weight).cast("long").alias(weight)
    )
    per_partition = rows.mapInPandas(_summarize(key, weight, counters), schema)
    return per_partition.groupBy(key).agg(F.sum("_estimate").alias("Estimate"))
