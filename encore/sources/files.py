"""Delivered CSV files as landing lines, numbered without reading a file in one task.

Spark splits large files between tasks, so no task knows how many lines stand before its
own.  Each split numbers its lines from its start; the line counts of the splits before
it in the file, one row per split, give the rest.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """FileName (path within the folder), LineNumber (from 1) and Line of all CSV files below it.

    A line ends at a line feed, with or without a carriage return before it, or at the
    end of the file.  The lines are written to the checkpoint folder once, which fixes
    their order within each split.
    """
    inside = urlparse(folder).path.rstrip("/") + "/"
    # The path is URL-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    split = ["FileName", "_start"]
    lines = materialize(
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
        .select(
            F.substr(path, F.locate(inside, path) + len(inside)).alias("FileName"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"),
            F.regexp_replace("value", r"\r\z", "").alias("Line"),
        )
    )
    splits = lines.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("FileName").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split, (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(offsets, split).select("FileName", (F.col("_at") + F.col("_shift")).alias("LineNumber"), "Line")
