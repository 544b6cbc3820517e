"""Approximate answers with small, mergeable sketches.

* distinct customers per country: HyperLogLog++ (``approx_count_distinct``),
  a few kilobytes per country, merged on the map side;
* track-length quantiles per genre: Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error far below 1 %;
* heavy-hitter tracks: Misra-Gries summaries per partition (see
  :mod:`encore.operators.sketches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sketches import misra_gries
from encore.sources.tables import Store

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 1000


def approx_customers_by_country(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy(F.col("BillingCountry").alias("Country")).agg(
        F.approx_count_distinct("CustomerId", rsd=DISTINCT_RSD).cast("bigint").alias("ApproxCustomers")
    )


def approx_track_length_quantiles(track: DataFrame, genre: DataFrame) -> DataFrame:
    q = F.percentile_approx("Milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        track.where(F.col("Milliseconds").isNotNull())
        .select("GenreId", "Milliseconds")
        .join(genre.select("GenreId", F.col("Name").alias("Genre")), "GenreId")
        .groupBy("Genre")
        .agg(F.count(F.lit(1)).alias("Tracks"), q.alias("_q"))
        .select(
            "Genre",
            "Tracks",
            F.col("_q")[0].cast("bigint").alias("P50Milliseconds"),
            F.col("_q")[1].cast("bigint").alias("P90Milliseconds"),
        )
    )


def approx_heavy_hitter_tracks(invoice_line: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Tracks selling more than ``share`` of all units, with their approximate units.

    Estimates are low by at most N / (counters + 1) = N / 2001 < 0.0005 N, so
    reporting estimates of at least (share - 0.0005) N keeps every track
    above share * N and no track below (share - 0.001) N.
    """
    slack = 1.0 / (counters + 1)
    lines = invoice_line.where(F.col("TrackId").isNotNull() & F.col("Quantity").isNotNull())
    total = lines.agg(F.sum("Quantity")).first()[0] or 0
    estimates = misra_gries(lines, "TrackId", "Quantity", counters)
    return estimates.where(F.col("Estimate") >= (share - slack) * total).select(
        "TrackId", F.col("Estimate").alias("ApproxUnits")
    )


def run_approx_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers_by_country(Store(spark, root).invoice)


def run_approx_track_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return approx_track_length_quantiles(s.track, s.genre)


def run_approx_heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hitter_tracks(Store(spark, root).invoice_line)
