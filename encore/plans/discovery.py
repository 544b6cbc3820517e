"""Which genres customers buy, in which order, and how many buy two of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import materialize
from encore.sources.tables import Store
from encore.sources.warehouse import Warehouse

SKETCH_TABLE = "genre_customers_by_month"
#: A sketch keeps at most 2**13 hashes, about 64 kB, and is off by 1.1 % as a rule.
SKETCH_SIZE = 13


def genre_purchases(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Distinct (CustomerId, InvoiceDate, Genre) of the sales whose keys all lead somewhere."""
    names = genre.where("Name is not null").select("GenreId", F.col("Name").alias("Genre"))
    genres = track.select("TrackId", "GenreId").join(names, "GenreId").select("TrackId", "Genre")
    sold = invoice_line.select("InvoiceId", "TrackId").distinct().join(genres, "TrackId").select("InvoiceId", "Genre").distinct()
    buyers = invoice.where("CustomerId is not null and InvoiceDate is not null").select("InvoiceId", "CustomerId", "InvoiceDate")
    return sold.join(buyers, "InvoiceId").select("CustomerId", "InvoiceDate", "Genre")


def genre_sequences(purchases: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Orders in which at least ``min_share`` of the customers discovered two or more genres.

    Sequences grow by one genre a round.  Each customer's row carries the genres discovered after the
    sequence so far, so the next round needs no join with the sales.  A sequence is followed by no
    more customers than its start, so only frequent ones go on.

    There are many such rows, so they hold numbers only: the sequence's, and for each genre its own and how many
    the customer discovered later.  In order of discovery, those are the last ones of the row.
    """
    first = materialize(purchases.groupBy("CustomerId", "Genre").agg(F.min("InvoiceDate").alias("since")))
    names = materialize(first.select("Genre").distinct().coalesce(1).withColumn("number", F.monotonically_increasing_id()))
    later = F.rank().over(Window.partitionBy("CustomerId").orderBy(F.desc("since"))) - 1
    customers = materialize(
        first.join(names, "Genre").select("CustomerId", (later * F.lit(2**32) + F.col("number")).alias("code"))
        .groupBy("CustomerId").agg(F.sort_array(F.collect_list("code"), asc=False).alias("rest"))
    )
    total = customers.count()
    rows = customers.select(F.lit(0).cast("long").alias("sequence"), "rest")
    known = customers.sparkSession.range(1).select(F.col("id").alias("sequence"), F.array().cast("array<string>").alias("Genres"))
    found = []
    while True:
        grown = rows.select("sequence", "rest", F.explode("rest").alias("code")).select(
            "sequence", F.expr("code & 4294967295").alias("number"), F.expr("cast(shiftright(code, 32) as int)").alias("later"), "rest"
        )
        counts = grown.groupBy("sequence", "number").agg(F.count(F.lit(1)).alias("Customers")).where(F.col("Customers") / total >= min_share)
        frequent = materialize(
            counts.join(known, "sequence").join(names, "number")
            .select("sequence", "number", F.concat("Genres", F.array("Genre")).alias("Genres"), "Customers", F.monotonically_increasing_id().alias("next"))
        )
        if frequent.isEmpty():
            break
        found.append(frequent.select("Genres", "Customers"))
        known = frequent.select(F.col("next").alias("sequence"), "Genres")
        rows = materialize(
            grown.where("later > 0").join(frequent.select("sequence", "number", "next"), ["sequence", "number"])
            .select(F.col("next").alias("sequence"), F.expr("slice(rest, size(rest) - later + 1, later)").alias("rest"))
        )
    none = customers.sparkSession.createDataFrame([], "Genres array<string>, Customers bigint")
    return reduce(DataFrame.unionByName, found[1:], none)


def store_genre_sketches(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One Theta sketch of the customers of each genre and month."""
    monthly = purchases.groupBy("Genre", F.trunc("InvoiceDate", "month").alias("Month"))
    return warehouse.replace(SKETCH_TABLE, monthly.agg(F.theta_sketch_agg("CustomerId", SKETCH_SIZE).alias("Customers")))


def customer_overlap(sketches: DataFrame) -> DataFrame:
    """Per year and two genres: estimated customers of each, of either and of both, from sketches alone."""
    yearly = materialize(
        sketches.groupBy(F.year("Month").alias("Year"), "Genre").agg(F.theta_union_agg("Customers", SKETCH_SIZE).alias("sketch"))
    )
    side = lambda name: yearly.select("Year", F.col("Genre").alias(f"Genre{name}"), F.col("sketch").alias(name))
    return side("A").join(side("B"), "Year").where("GenreA < GenreB").select(
        "Year", "GenreA", "GenreB",
        F.theta_sketch_estimate("A").alias("CustomersA"),
        F.theta_sketch_estimate("B").alias("CustomersB"),
        F.theta_sketch_estimate(F.theta_union("A", "B", SKETCH_SIZE)).alias("CustomersEither"),
        F.theta_sketch_estimate(F.theta_intersection("A", "B")).alias("CustomersBoth"),
    )


CUSTOMER_OVERLAP_SQL = """
WITH bought AS (
  SELECT DISTINCT year(i.InvoiceDate) AS Year, g.Name AS Genre, i.CustomerId
  FROM invoice_line l JOIN invoice i USING (InvoiceId) JOIN track t USING (TrackId) JOIN genre g ON g.GenreId = t.GenreId
  WHERE i.CustomerId IS NOT NULL AND i.InvoiceDate IS NOT NULL AND g.Name IS NOT NULL
), counts AS (SELECT Year, Genre, count(*) AS n FROM bought GROUP BY ALL
), both_of AS (
  SELECT a.Year, a.Genre AS A, b.Genre AS B, count(*) AS n
  FROM bought a JOIN bought b ON a.Year = b.Year AND a.CustomerId = b.CustomerId AND a.Genre < b.Genre GROUP BY ALL
)
SELECT a.Year, a.Genre AS GenreA, b.Genre AS GenreB, a.n AS CustomersA, b.n AS CustomersB,
       a.n + b.n - coalesce(o.n, 0) AS CustomersEither, coalesce(o.n, 0) AS CustomersBoth
FROM counts a JOIN counts b ON a.Year = b.Year AND a.Genre < b.Genre
LEFT JOIN both_of o ON o.Year = a.Year AND o.A = a.Genre AND o.B = b.Genre
"""


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return genre_purchases(s.invoice_line, s.invoice, s.track, s.genre)


def run_genre_sequences(spark: SparkSession, root: str) -> DataFrame:
    return genre_sequences(_purchases(spark, root))


def run_customer_overlap_sketches(spark: SparkSession, root: str) -> DataFrame:
    return customer_overlap(store_genre_sketches(_purchases(spark, root), Warehouse(spark)))
