"""Customer analyses: lifetime value, RFM scores, activity and cohorts.

Every analysis first reduces invoices to one row per customer (or per
customer and month) with a partial aggregate, so the few customers who buy
far more than others reach the shuffle as one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import as_money, money_sum, money_total, month_index, year_month
from encore.operators.ranking import with_global_position
from encore.sources.tables import Store


def _buyers(invoice: DataFrame) -> DataFrame:
    """Invoices with a customer and a date."""
    return invoice.where(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull())


def _month_label(index) -> F.Column:
    """``yyyy-MM`` label of a month index (months since year 0)."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def customer_lifetime_value(invoice: DataFrame) -> DataFrame:
    return (
        invoice.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
            F.count(F.lit(1)).alias("Invoices"),
            money_sum("Total").alias("TotalSpent"),
            F.avg("Total").alias("AvgInvoice"),
        )
    )


def customer_rfm(invoice: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every buying customer.

    A score is the customer's quintile by exact position among all n
    customers ordered from worst to best (ties by CustomerId):
    ``1 + floor(5 * (i - 1) / n)``.  Positions come from a distributed
    ranking, so no step holds all customers in one task.
    """
    per_customer = (
        _buyers(invoice)
        .groupBy("CustomerId")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max("InvoiceDate"))).alias("RecencyDays"),
            F.count(F.lit(1)).alias("Frequency"),
            F.coalesce(money_total("Total"), F.lit(0).cast("decimal(28,6)")).alias("_monetary"),
        )
    )

    def score(df: DataFrame, name: str, *order) -> DataFrame:
        ranked = with_global_position(df, [*order, F.asc("CustomerId")], "_pos", total="_n")
        value = 1 + F.floor(5 * (F.col("_pos") - 1) / F.col("_n"))
        return ranked.withColumn(name, value.cast("int")).drop("_pos", "_n")

    scored = score(per_customer, "RScore", F.desc("RecencyDays"))
    scored = score(scored, "FScore", F.asc("Frequency"))
    scored = score(scored, "MScore", F.asc("_monetary"))
    return scored.select(
        "CustomerId",
        F.col("RecencyDays").cast("int").alias("RecencyDays"),
        "Frequency",
        as_money("_monetary").alias("Monetary"),
        "RScore",
        "FScore",
        "MScore",
    )


def monthly_active_customers(invoice: DataFrame) -> DataFrame:
    return (
        _buyers(invoice)
        .select(year_month(F.col("InvoiceDate")).alias("YearMonth"), "CustomerId")
        .distinct()
        .groupBy("YearMonth")
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    )


def _first_month(invoice: DataFrame) -> DataFrame:
    return _buyers(invoice).groupBy("CustomerId").agg(F.min(month_index(F.col("InvoiceDate"))).alias("_cohort"))


def cohort_retention(invoice: DataFrame) -> DataFrame:
    """Customers of each first-purchase month buying again n months later."""
    active = _buyers(invoice).select("CustomerId", month_index(F.col("InvoiceDate")).alias("_m")).distinct()
    cohorts = _first_month(invoice)
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("CohortSize"))
    per_offset = (
        active.join(cohorts, "CustomerId")
        .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("MonthsSince"))
        .agg(F.count(F.lit(1)).alias("Customers"))
    )
    return per_offset.join(sizes, "_cohort").select(
        _month_label(F.col("_cohort")).alias("CohortMonth"),
        F.col("MonthsSince").cast("int").alias("MonthsSince"),
        "Customers",
        "CohortSize",
    )


def new_customers_by_month(invoice: DataFrame) -> DataFrame:
    return (
        _first_month(invoice)
        .groupBy(_month_label(F.col("_cohort")).alias("YearMonth"))
        .agg(F.count(F.lit(1)).alias("NewCustomers"))
    )


def repeat_purchase_gap(invoice: DataFrame) -> DataFrame:
    """Average days between consecutive purchases: (last - first) / (n - 1)."""
    per_customer = _buyers(invoice).groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("Invoices"),
        F.min("InvoiceDate").alias("_first"),
        F.max("InvoiceDate").alias("_last"),
    )
    span_days = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / F.lit(86_400_000_000.0)
    return per_customer.where(F.col("Invoices") >= 2).select(
        "CustomerId", "Invoices", (span_days / (F.col("Invoices") - 1)).alias("AvgGapDays")
    )


def customer_top_genre(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame
) -> DataFrame:
    """Each customer's genre name with most units; ties to the smaller name.

    Lines are summed per (customer, track) before the catalogue joins, and
    the favourite is picked by an aggregate (minimum of (-units, name)),
    which combines on the map side.
    """
    buyers = invoice.where(F.col("CustomerId").isNotNull()).select("InvoiceId", "CustomerId")
    per_track = (
        invoice_line.where(F.col("TrackId").isNotNull())
        .join(buyers, "InvoiceId")
        .groupBy("CustomerId", "TrackId")
        .agg(F.sum("Quantity").alias("_units"))
    )
    per_genre = (
        per_track.join(track.select("TrackId", "GenreId"), "TrackId")
        .join(genre.select("GenreId", F.col("Name").alias("Genre")), "GenreId")
        .groupBy("CustomerId", "Genre")
        .agg(F.coalesce(F.sum("_units"), F.lit(0)).alias("_units"))
    )
    key = F.struct(
        (-F.col("_units")).alias("neg_units"),
        F.col("Genre").isNull().alias("null_name"),
        F.col("Genre").alias("Genre"),
        F.col("_units").alias("units"),
    )
    best = per_genre.groupBy("CustomerId").agg(F.min(key).alias("_b"))
    return best.select("CustomerId", F.col("_b.Genre").alias("Genre"), F.col("_b.units").alias("TotalTracksSold"))


def purchases_per_customer(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices, amount billed and units bought per customer id (NULL a group).

    Units are summed per invoice first; invoice ids are unique, so the left
    join to invoices never multiplies an invoice.
    """
    units = (
        invoice_line.where(F.col("InvoiceId").isNotNull())
        .groupBy("InvoiceId")
        .agg(F.sum("Quantity").alias("_units"))
    )
    return (
        invoice.select("InvoiceId", "CustomerId", "Total")
        .join(units, "InvoiceId", "left")
        .groupBy("CustomerId")
        .agg(
            F.count(F.lit(1)).alias("Invoices"),
            money_sum("Total").alias("TotalSpent"),
            F.coalesce(F.sum("_units"), F.lit(0)).alias("TracksBought"),
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT CustomerId, MIN(InvoiceDate) AS FirstPurchase, MAX(InvoiceDate) AS LastPurchase,
       COUNT(*) AS Invoices, SUM(Total) AS TotalSpent, AVG(Total) AS AvgInvoice
FROM invoice WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

CUSTOMER_RFM_SQL = """
WITH c AS (
  SELECT CustomerId,
         CAST(date_diff('day', CAST(MAX(InvoiceDate) AS DATE), DATE '2025-01-01') AS INTEGER) AS RecencyDays,
         COUNT(*) AS Frequency,
         CAST(COALESCE(SUM(CAST(Total AS DECIMAL(18,6))), 0) AS DOUBLE) AS Monetary
  FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY CustomerId
), r AS (
  SELECT *, COUNT(*) OVER () AS n,
         row_number() OVER (ORDER BY RecencyDays DESC, CustomerId) AS ri,
         row_number() OVER (ORDER BY Frequency ASC, CustomerId) AS fi,
         row_number() OVER (ORDER BY Monetary ASC, CustomerId) AS mi
  FROM c
)
SELECT CustomerId, RecencyDays, Frequency, Monetary,
       CAST(1 + floor(5 * (ri - 1) / n) AS INTEGER) AS RScore,
       CAST(1 + floor(5 * (fi - 1) / n) AS INTEGER) AS FScore,
       CAST(1 + floor(5 * (mi - 1) / n) AS INTEGER) AS MScore
FROM r
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, COUNT(DISTINCT CustomerId) AS ActiveCustomers
FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1
"""

COHORT_RETENTION_SQL = """
WITH b AS (SELECT CustomerId, InvoiceDate FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL),
f AS (SELECT CustomerId, MIN(date_trunc('month', InvoiceDate)) AS cm FROM b GROUP BY CustomerId),
s AS (SELECT cm, COUNT(*) AS CohortSize FROM f GROUP BY cm)
SELECT strftime(f.cm, '%Y-%m') AS CohortMonth,
       CAST(date_diff('month', f.cm, date_trunc('month', b.InvoiceDate)) AS INTEGER) AS MonthsSince,
       COUNT(DISTINCT b.CustomerId) AS Customers, s.CohortSize
FROM b JOIN f ON b.CustomerId = f.CustomerId JOIN s ON s.cm = f.cm
GROUP BY 1, 2, s.CohortSize
"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH f AS (
  SELECT CustomerId, MIN(InvoiceDate) AS first FROM invoice
  WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY CustomerId
)
SELECT strftime(first, '%Y-%m') AS YearMonth, COUNT(*) AS NewCustomers FROM f GROUP BY 1
"""

REPEAT_PURCHASE_GAP_SQL = """
SELECT CustomerId, COUNT(*) AS Invoices,
       (epoch_us(MAX(InvoiceDate)) - epoch_us(MIN(InvoiceDate))) / 86400000000.0 / (COUNT(*) - 1) AS AvgGapDays
FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL
GROUP BY CustomerId HAVING COUNT(*) >= 2
"""

CUSTOMER_TOP_GENRE_SQL = """
WITH s AS (
  SELECT i.CustomerId, g.Name AS Genre, CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN track t ON l.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
  WHERE i.CustomerId IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY TotalTracksSold DESC, Genre ASC NULLS LAST) AS rn FROM s
)
SELECT CustomerId, Genre, TotalTracksSold FROM r WHERE rn = 1
"""

PURCHASES_PER_CUSTOMER_SQL = """
WITH u AS (SELECT InvoiceId, SUM(Quantity) AS units FROM invoice_line GROUP BY InvoiceId)
SELECT i.CustomerId, COUNT(*) AS Invoices, SUM(i.Total) AS TotalSpent,
       CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS TracksBought
FROM invoice i LEFT JOIN u ON i.InvoiceId = u.InvoiceId
GROUP BY i.CustomerId
"""


def run_customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(Store(spark, root).invoice)


def run_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm(Store(spark, root).invoice)


def run_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_customers(Store(spark, root).invoice)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Store(spark, root).invoice)


def run_new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return new_customers_by_month(Store(spark, root).invoice)


def run_repeat_purchase_gap(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_gap(Store(spark, root).invoice)


def run_customer_top_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return customer_top_genre(s.invoice_line, s.invoice, s.track, s.genre)


def run_purchases_per_customer(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return purchases_per_customer(s.invoice, s.invoice_line)
