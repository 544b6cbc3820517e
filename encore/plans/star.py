"""The star schema: four dimensions and the invoice-line fact.

Each builder is a pure function of the staging DataFrames.  Dimensions keep
each distinct projected row once (exact duplicates collapse, different
versions of one id stay), so they are ``select(...).distinct()``: a partial
aggregate on the map side, one shuffle on the whole row, a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import day_of_week_from_sunday, line_amount
from encore.sources.tables import Store

EMPLOYEE_COLUMNS = ["EmployeeId", "LastName", "FirstName", "HireDate", "Address", "City", "Country", "PostalCode"]
CUSTOMER_COLUMNS = ["CustomerId", "FirstName", "LastName", "Address", "City", "Country", "PostalCode"]


def dim_employee(employee: DataFrame) -> DataFrame:
    """Distinct employee records reduced to name, hire date and address."""
    return employee.select(*EMPLOYEE_COLUMNS).distinct()


def dim_customer(customer: DataFrame) -> DataFrame:
    """Distinct customer records reduced to name and address."""
    return customer.select(*CUSTOMER_COLUMNS).distinct()


def dim_track(
    track: DataFrame,
    album: DataFrame,
    artist: DataFrame,
    media_type: DataFrame,
    genre: DataFrame,
) -> DataFrame:
    """Each track with album title, artist, media type and genre names.

    Inner joins: a track with a NULL or unknown key in any lookup is left
    out.  The fixed-size lookups (media type, genre) are small enough for
    Spark to broadcast by its own size check; album and artist grow with
    the catalogue, so the planner chooses between broadcast and
    sort-merge at run time.
    """
    t = track.select("TrackId", "Name", "AlbumId", "MediaTypeId", "GenreId", "Composer", "Milliseconds", "Bytes")
    al = album.select("AlbumId", F.col("Title").alias("AlbumTitle"), "ArtistId")
    ar = artist.select("ArtistId", F.col("Name").alias("ArtistName"))
    mt = media_type.select("MediaTypeId", F.col("Name").alias("MediaTypeName"))
    g = genre.select("GenreId", F.col("Name").alias("GenreName"))
    # The fixed-size lookups go first: they drop tracks without a media type
    # or genre before any shuffle.  Album and artist are joined to each other
    # first, so the track rows are shuffled once, on AlbumId.
    joined = t.join(mt, "MediaTypeId").join(g, "GenreId").join(al.join(ar, "ArtistId"), "AlbumId")
    return joined.select(
        "TrackId", "Name", "AlbumTitle", "ArtistName", "MediaTypeName", "GenreName",
        "Composer", "Milliseconds", "Bytes",
    ).distinct()


def dim_date(invoice: DataFrame) -> DataFrame:
    """One row per distinct invoice timestamp with its calendar parts."""
    ts = F.col("DateKey")
    return (
        invoice.select(F.col("InvoiceDate").alias("DateKey"))
        .distinct()
        .select(
            "DateKey",
            F.year(ts).alias("Year"),
            F.month(ts).alias("Month"),
            F.dayofmonth(ts).alias("Day"),
            day_of_week_from_sunday(ts).alias("DayOfWeek"),
            F.quarter(ts).alias("Quarter"),
        )
    )


def dim_date_with_time(invoice: DataFrame) -> DataFrame:
    """The date dimension plus calendar date and time of day; no NULL key row."""
    base = dim_date(invoice.where(F.col("InvoiceDate").isNotNull()))
    ts = F.col("DateKey")
    return base.select(
        "DateKey",
        F.to_date(ts).alias("DateOnly"),
        "Year", "Month", "Day", "DayOfWeek", "Quarter",
        F.hour(ts).alias("Hour"),
        F.minute(ts).alias("Minute"),
        F.second(ts).alias("Second"),
    )


def fact_invoiceline(invoice_line: DataFrame) -> DataFrame:
    """Every invoice line with its line total; no dedup, orphans kept."""
    return invoice_line.select(
        "InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity",
        line_amount().alias("Total"),
    )


def fact_sales_enriched(invoice_line: DataFrame, invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """The fact linked to the customer, support employee and date keys.

    Invoice ids are unique, so the left join to invoice never multiplies a
    line; the line appears once per distinct (CustomerId, SupportRepId)
    pair of its customer, or once with a NULL EmployeeId.
    """
    fact = fact_invoiceline(invoice_line)
    inv = invoice.select("InvoiceId", "CustomerId", F.col("InvoiceDate").alias("DateKey"))
    reps = customer.select("CustomerId", F.col("SupportRepId").alias("EmployeeId")).distinct()
    out = fact.join(inv, "InvoiceId", "left").join(reps, "CustomerId", "left")
    return out.select(
        "InvoiceLineId", "InvoiceId", "TrackId", "CustomerId", "EmployeeId", "DateKey",
        "UnitPrice", "Quantity", "Total",
    )


# Reference SQL of each builder, over views named after the staging tables.
DIM_EMPLOYEE_SQL = """
SELECT DISTINCT EmployeeId, LastName, FirstName, HireDate, Address, City, Country, PostalCode
FROM employee
"""

DIM_CUSTOMER_SQL = """
SELECT DISTINCT CustomerId, FirstName, LastName, Address, City, Country, PostalCode
FROM store_customer
"""

DIM_TRACK_SQL = """
SELECT DISTINCT t.TrackId, t.Name, al.Title AS AlbumTitle, ar.Name AS ArtistName,
       mt.Name AS MediaTypeName, g.Name AS GenreName, t.Composer, t.Milliseconds, t.Bytes
FROM track t
JOIN album al ON t.AlbumId = al.AlbumId
JOIN artist ar ON al.ArtistId = ar.ArtistId
JOIN media_type mt ON t.MediaTypeId = mt.MediaTypeId
JOIN genre g ON t.GenreId = g.GenreId
"""

DIM_DATE_SQL = """
SELECT DISTINCT InvoiceDate AS DateKey,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(day(InvoiceDate) AS INTEGER) AS Day,
       CAST(dayofweek(InvoiceDate) AS INTEGER) AS DayOfWeek,
       CAST(quarter(InvoiceDate) AS INTEGER) AS Quarter
FROM invoice
"""

DIM_DATE_WITH_TIME_SQL = """
SELECT DISTINCT InvoiceDate AS DateKey, CAST(InvoiceDate AS DATE) AS DateOnly,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(day(InvoiceDate) AS INTEGER) AS Day,
       CAST(dayofweek(InvoiceDate) AS INTEGER) AS DayOfWeek,
       CAST(quarter(InvoiceDate) AS INTEGER) AS Quarter,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
       CAST(minute(InvoiceDate) AS INTEGER) AS Minute,
       CAST(second(InvoiceDate) AS INTEGER) AS Second
FROM invoice WHERE InvoiceDate IS NOT NULL
"""

FACT_INVOICELINE_SQL = """
SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity, UnitPrice * Quantity AS Total
FROM invoice_line
"""

FACT_SALES_ENRICHED_SQL = """
WITH reps AS (
  SELECT DISTINCT CustomerId, SupportRepId FROM store_customer
)
SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, r.SupportRepId AS EmployeeId,
       i.InvoiceDate AS DateKey, l.UnitPrice, l.Quantity, l.UnitPrice * l.Quantity AS Total
FROM invoice_line l
LEFT JOIN invoice i ON l.InvoiceId = i.InvoiceId
LEFT JOIN reps r ON i.CustomerId = r.CustomerId
"""


def build_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    return dim_employee(Store(spark, root).employee)


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(Store(spark, root).customer)


def build_dim_track(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return dim_track(s.track, s.album, s.artist, s.media_type, s.genre)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(Store(spark, root).invoice)


def build_dim_date_with_time(spark: SparkSession, root: str) -> DataFrame:
    return dim_date_with_time(Store(spark, root).invoice)


def build_fact_invoiceline(spark: SparkSession, root: str) -> DataFrame:
    return fact_invoiceline(Store(spark, root).invoice_line)


def build_fact_sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return fact_sales_enriched(s.invoice_line, s.invoice, s.customer)
