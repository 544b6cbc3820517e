"""Sales analyses: revenue over time and place, best sellers, trends.

Plan shape.  Invoice lines are by far the largest table, and one track can
sit on a tenth of them.  Every analysis here first reduces the lines to
one row per (bucket, TrackId) with a partial aggregate, where the bucket
is whatever the report needs from the invoice (a year, a quarter, a
country).  The map-side combine turns a hot track into one row per map
task before the shuffle, and the catalogue joins that follow meet one row
per track and bucket instead of one per line.  Sums distribute over the
inner joins, so this equals joining first.

Money is summed in fixed point (``money_total``) through every level and
turned into a double at the end, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import (
    as_money,
    full_name,
    line_amount,
    money_sum,
    money_total,
    quarter_index,
    year_month,
    year_quarter,
)
from encore.operators.ordering import keys_asc, measure_desc, top_k
from encore.plans.dashboard import album_units, albums_with_artist
from encore.sources.tables import Store


def _amount() -> Column:
    return line_amount("UnitPrice", "Quantity")


def track_sales(invoice_line: DataFrame, *buckets: str) -> DataFrame:
    """Per bucket columns and TrackId: Lines, Units (NULL if all NULL) and
    fixed-point Revenue over lines where price and quantity are both set."""
    return (
        invoice_line.where(F.col("TrackId").isNotNull())
        .groupBy(*buckets, "TrackId")
        .agg(
            F.count(F.lit(1)).alias("Lines"),
            F.sum("Quantity").alias("Units"),
            money_total(_amount()).alias("Revenue"),
        )
    )


def lines_with_invoice(invoice_line: DataFrame, invoice: DataFrame, *cols: Column) -> DataFrame:
    """Lines matched to their invoice, carrying the given invoice expressions."""
    inv = invoice.select("InvoiceId", *cols)
    return invoice_line.join(inv, "InvoiceId")


def _genre(genre: DataFrame) -> DataFrame:
    return genre.select("GenreId", F.col("Name").alias("Genre"))


# -- revenue over invoices ---------------------------------------------------


def revenue_by_month(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy(year_month(F.col("InvoiceDate")).alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Invoices"), money_sum("Total").alias("TotalRevenue")
    )


def revenue_by_country_quarter(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy(
        F.col("BillingCountry").alias("Country"), year_quarter(F.col("InvoiceDate")).alias("YearQ")
    ).agg(F.count(F.lit(1)).alias("Invoices"), money_sum("Total").alias("TotalRevenue"))


def revenue_rollup_country_city(invoice: DataFrame) -> DataFrame:
    """Revenue per (country, city), per country and overall, with a Level tag.

    ``rollup`` computes all three levels from one partial aggregate;
    ``grouping_id`` tells a NULL country value apart from a rolled-up one.
    """
    rolled = invoice.rollup(
        F.col("BillingCountry").alias("Country"), F.col("BillingCity").alias("City")
    ).agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("Invoices"),
        money_sum("Total").alias("TotalRevenue"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("city"))
        .when(F.col("_level") == 1, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("Level"), "Country", "City", "Invoices", "TotalRevenue")


def running_revenue(invoice: DataFrame) -> DataFrame:
    """Daily revenue and its running total from the first day on.

    A running total over one unpartitioned window would pull every day
    into one task.  Instead each year runs its own window, and each year is
    shifted by the total of the years before it, a window over one row
    per year.
    """
    daily = (
        invoice.where(F.col("InvoiceDate").isNotNull())
        .groupBy(F.to_date("InvoiceDate").alias("Day"))
        .agg(F.coalesce(money_total("Total"), F.lit(0).cast("decimal(28,6)")).alias("_rev"))
        .withColumn("_year", F.year("Day"))
    )
    in_year = Window.partitionBy("_year").orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        daily.groupBy("_year")
        .agg(F.sum("_rev").alias("_ytot"))
        .select("_year", F.coalesce(F.sum("_ytot").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        daily.withColumn("_within", F.sum("_rev").over(in_year))
        .join(offsets, "_year")
        .select(
            "Day",
            as_money("_rev").alias("DayRevenue"),
            as_money(F.col("_offset") + F.col("_within")).alias("CumulativeRevenue"),
        )
    )


def revenue_growth_qoq(invoice: DataFrame) -> DataFrame:
    """Quarter revenue against the calendar quarter immediately before it."""
    per_q = (
        invoice.where(F.col("InvoiceDate").isNotNull())
        .groupBy(
            quarter_index(F.col("InvoiceDate")).alias("_q"),
            year_quarter(F.col("InvoiceDate")).alias("YearQ"),
        )
        .agg(F.coalesce(money_sum("Total"), F.lit(0.0)).alias("TotalRevenue"))
    )
    prev = per_q.select((F.col("_q") + 1).alias("_q"), F.col("TotalRevenue").alias("PreviousRevenue"))
    return per_q.join(prev, "_q", "left").select(
        "YearQ",
        "TotalRevenue",
        "PreviousRevenue",
        F.when(
            F.col("PreviousRevenue").isNotNull() & (F.col("PreviousRevenue") != 0),
            (F.col("TotalRevenue") - F.col("PreviousRevenue")) / F.col("PreviousRevenue"),
        ).alias("Growth"),
    )


def revenue_by_support_rep(invoice: DataFrame, customer: DataFrame, employee: DataFrame) -> DataFrame:
    """Revenue of the customers each support representative serves.

    Invoices are summed per customer first, so a heavy buyer reaches the
    join as one row.  An invoice counts once per distinct (customer,
    representative) pair.
    """
    per_customer = (
        invoice.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.count(F.lit(1)).alias("_n"), money_total("Total").alias("_rev"))
    )
    pairs = (
        customer.where(F.col("SupportRepId").isNotNull()).select("CustomerId", "SupportRepId").distinct()
    )
    per_rep = (
        per_customer.join(pairs, "CustomerId")
        .groupBy("SupportRepId")
        .agg(F.sum("_n").alias("Invoices"), as_money(F.sum("_rev")).alias("TotalRevenue"))
    )
    name = F.struct("FirstName", "LastName")
    names = employee.groupBy(F.col("EmployeeId").alias("SupportRepId")).agg(
        F.min(name).alias("_lo"), F.max(name).alias("_hi")
    )
    one_name = F.when(
        F.col("_lo").eqNullSafe(F.col("_hi")), full_name(F.col("_lo.FirstName"), F.col("_lo.LastName"))
    )
    return per_rep.join(names, "SupportRepId", "left").select(
        "SupportRepId", one_name.alias("SupportRepName"), F.col("Invoices").cast("bigint").alias("Invoices"), "TotalRevenue"
    )


# -- sales by catalogue --------------------------------------------------------


def line_revenue_by_genre(invoice_line: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    return (
        track_sales(invoice_line)
        .join(track.select("TrackId", "GenreId"), "TrackId")
        .join(_genre(genre), "GenreId")
        .groupBy("Genre")
        .agg(
            F.sum("Lines").alias("Lines"),
            F.sum("Units").alias("TotalTracksSold"),
            as_money(F.sum("Revenue")).alias("Revenue"),
        )
    )


def revenue_by_media_type(invoice_line: DataFrame, track: DataFrame, media_type: DataFrame) -> DataFrame:
    return (
        track_sales(invoice_line)
        .join(track.select("TrackId", "MediaTypeId"), "TrackId")
        .join(media_type.select("MediaTypeId", F.col("Name").alias("MediaType")), "MediaTypeId")
        .groupBy("MediaType")
        .agg(F.sum("Units").alias("TotalTracksSold"), as_money(F.sum("Revenue")).alias("Revenue"))
    )


def top_tracks(invoice_line: DataFrame, track: DataFrame, k: int = 20) -> DataFrame:
    """The k tracks with most units; the title is looked up for the k only."""
    per_track = track_sales(invoice_line).select(
        "TrackId", F.coalesce("Units", F.lit(0)).alias("TotalTracksSold")
    )
    best = top_k(per_track, k, F.desc("TotalTracksSold"), F.asc("TrackId"))
    return (
        best.join(track.select("TrackId", "Name"), "TrackId", "left")
        .select("TrackId", "Name", "TotalTracksSold")
        .orderBy(F.desc("TotalTracksSold"), F.asc("TrackId"))
    )


def _artist_sales(invoice_line: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, *buckets: str):
    """Lines, Units and Revenue per bucket and artist row, summed per track and
    per album on the way so each join meets one row per track or album."""
    per_album = (
        track_sales(invoice_line, *buckets)
        .join(track.select("TrackId", "AlbumId"), "TrackId")
        .groupBy(*buckets, "AlbumId")
        .agg(F.sum("Lines").alias("Lines"), F.sum("Units").alias("Units"), F.sum("Revenue").alias("Revenue"))
    )
    return per_album.join(albums_with_artist(album, artist), "AlbumId")


def top_artists_by_revenue(
    invoice_line: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, k: int = 10
) -> DataFrame:
    per_artist = (
        _artist_sales(invoice_line, track, album, artist)
        .groupBy("Artist")
        .agg(
            F.coalesce(as_money(F.sum("Revenue")), F.lit(0.0)).alias("Revenue"),
            F.coalesce(F.sum("Units"), F.lit(0)).alias("TotalTracksSold"),
        )
    )
    return top_k(per_artist, k, F.desc("Revenue"), F.asc_nulls_last("Artist"))


def top_albums_per_genre(
    invoice_line: DataFrame, track: DataFrame, album: DataFrame, genre: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-selling albums of each genre name.

    The rank filter lets Spark keep only each genre's k best rows per task
    before the shuffle (a window group limit), so the window never sees a
    whole genre.
    """
    per_album = (
        track_sales(invoice_line)
        .join(track.select("TrackId", "GenreId", "AlbumId"), "TrackId")
        .groupBy("GenreId", "AlbumId")
        .agg(F.sum("Units").alias("Units"))
        .join(_genre(genre), "GenreId")
        .join(album.select("AlbumId", F.col("Title").alias("Album")), "AlbumId")
        .groupBy("Genre", "AlbumId", "Album")
        .agg(F.coalesce(F.sum("Units"), F.lit(0)).alias("TotalTracksSold"))
    )
    w = Window.partitionBy("Genre").orderBy(F.desc("TotalTracksSold"), F.asc("AlbumId"))
    return (
        per_album.withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= k)
        .select("Genre", "Rank", "AlbumId", "Album", "TotalTracksSold")
    )


def best_track_per_country(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """The best-selling track of each billing country.

    The winner is picked with an aggregate (the minimum of (-units,
    TrackId)), which combines on the map side, instead of a window that
    would put a whole country in one task.
    """
    lines = lines_with_invoice(invoice_line, invoice, F.col("BillingCountry").alias("Country"))
    per_track = track_sales(lines, "Country").select(
        "Country", "TrackId", F.coalesce("Units", F.lit(0)).alias("_units")
    )
    key = F.struct((-F.col("_units")).alias("neg_units"), F.col("TrackId").alias("TrackId"))
    best = per_track.groupBy("Country").agg(F.min(key).alias("_b"))
    return best.select(
        "Country", F.col("_b.TrackId").alias("TrackId"), (-F.col("_b.neg_units")).alias("TotalTracksSold")
    )


def genre_trend_by_quarter(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame
) -> DataFrame:
    lines = lines_with_invoice(invoice_line, invoice, year_quarter(F.col("InvoiceDate")).alias("YearQ"))
    return (
        track_sales(lines, "YearQ")
        .join(track.select("TrackId", "GenreId"), "TrackId")
        .join(_genre(genre), "GenreId")
        .groupBy("YearQ", "Genre")
        .agg(F.sum("Units").alias("TotalTracksSold"), as_money(F.sum("Revenue")).alias("Revenue"))
    )


def artist_sales_by_year(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame
) -> DataFrame:
    lines = lines_with_invoice(invoice_line, invoice, F.year("InvoiceDate").alias("Year"))
    return (
        _artist_sales(lines, track, album, artist, "Year")
        .groupBy("Year", "Artist")
        .agg(F.sum("Units").alias("TotalTracksSold"), as_money(F.sum("Revenue")).alias("Revenue"))
    )


def genre_rank_by_year(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame
) -> DataFrame:
    """Genre names ranked by units within each year; ties share a rank."""
    dated = invoice.where(F.col("InvoiceDate").isNotNull())
    lines = lines_with_invoice(invoice_line, dated, F.year("InvoiceDate").alias("Year"))
    per_genre = (
        track_sales(lines, "Year")
        .join(track.select("TrackId", "GenreId"), "TrackId")
        .join(_genre(genre), "GenreId")
        .groupBy("Year", "Genre")
        .agg(F.coalesce(F.sum("Units"), F.lit(0)).alias("TotalTracksSold"))
    )
    w = Window.partitionBy("Year").orderBy(F.desc("TotalTracksSold"))
    return per_genre.withColumn("Rank", F.rank().over(w))


def genre_share_by_country(
    invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame
) -> DataFrame:
    lines = lines_with_invoice(invoice_line, invoice, F.col("BillingCountry").alias("Country"))
    per_genre = (
        track_sales(lines, "Country")
        .join(track.select("TrackId", "GenreId"), "TrackId")
        .join(_genre(genre), "GenreId")
        .groupBy("Country", "Genre")
        .agg(F.coalesce(F.sum("Units"), F.lit(0)).alias("TotalTracksSold"))
    )
    totals = per_genre.groupBy(F.col("Country").alias("_country")).agg(F.sum("TotalTracksSold").alias("_all"))
    return per_genre.join(totals, F.col("Country").eqNullSafe(F.col("_country"))).select(
        "Country",
        "Genre",
        "TotalTracksSold",
        F.when(F.col("_all") != 0, F.col("TotalTracksSold") / F.col("_all")).alias("Share"),
    )


def top_album_per_top_artist(
    invoice_line: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, k: int = 10
) -> DataFrame:
    """The best album of each of the k best-selling artist names.

    One aggregate per artist gives both its total and its best album (the
    minimum of a struct ordered as the ranking wants), then the top k
    artists are cut without a full sort.
    """
    albums = album_units(invoice_line, track, album, artist)
    units = F.col("TotalTracksSold")
    best_key = F.struct(
        units.isNull().alias("a"), (-units).alias("b"), F.col("Album").isNull().alias("c"),
        F.col("Album").alias("Album"), units.alias("AlbumTracksSold"),
    )
    per_artist = albums.groupBy("Artist").agg(
        F.sum(units).alias("ArtistTracksSold"), F.min(best_key).alias("_best")
    )
    best = top_k(per_artist, k, F.desc_nulls_last("ArtistTracksSold"), F.asc_nulls_last("Artist"))
    return best.select(
        "Artist", "ArtistTracksSold", F.col("_best.Album").alias("Album"),
        F.col("_best.AlbumTracksSold").alias("AlbumTracksSold"),
    )


def price_drift(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Tracks sold at a price at least half a cent away from their list price."""
    per_price = (
        invoice_line.where(F.col("TrackId").isNotNull() & F.col("UnitPrice").isNotNull())
        .groupBy("TrackId", "UnitPrice")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = track.where(F.col("UnitPrice").isNotNull()).select("TrackId", F.col("UnitPrice").alias("ListPrice"))
    drifting = per_price.join(listed, "TrackId").where(F.abs(F.col("UnitPrice") - F.col("ListPrice")) >= 0.005)
    return drifting.groupBy("TrackId", "ListPrice").agg(
        F.sum("_n").alias("Lines"), F.min("UnitPrice").alias("MinPrice"), F.max("UnitPrice").alias("MaxPrice")
    )


def playlist_sales(playlist: DataFrame, playlist_track: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Units and revenue of each playlist's member tracks; every playlist row."""
    members = playlist_track.select("PlaylistId", "TrackId").distinct()
    per_playlist = (
        track_sales(invoice_line)
        .join(members, "TrackId")
        .groupBy("PlaylistId")
        .agg(F.sum("Units").alias("_units"), F.sum("Revenue").alias("_rev"))
    )
    return playlist.select("PlaylistId", "Name").join(per_playlist, "PlaylistId", "left").select(
        "PlaylistId",
        "Name",
        F.coalesce("_units", F.lit(0)).alias("TotalTracksSold"),
        F.coalesce(as_money("_rev"), F.lit(0.0)).alias("Revenue"),
    )


def invoice_reconciliation(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose billed total is missing or differs from their lines."""
    lines = invoice_line.where(F.col("InvoiceId").isNotNull()).distinct()
    per_invoice = lines.groupBy("InvoiceId").agg(
        money_total(_amount()).alias("_lt"), F.countDistinct("InvoiceLineId").alias("_lines")
    )
    joined = invoice.select("InvoiceId", "Total").join(per_invoice, "InvoiceId", "left").select(
        "InvoiceId", "Total", as_money("_lt").alias("LineTotal"), F.coalesce("_lines", F.lit(0)).alias("Lines")
    )
    differs = F.round("Total", 2) != F.round("LineTotal", 2)
    return joined.where(F.col("Total").isNull() | F.col("LineTotal").isNull() | differs).select(
        "InvoiceId", "Total", "LineTotal", "Lines", (F.col("Total") - F.col("LineTotal")).alias("Difference")
    )


def invoice_size_distribution(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """How many invoices have n distinct lines, n = 0, 1, 2, ...

    The basket sizes that drive the cost of co-purchase pairs.
    """
    per_invoice = (
        invoice_line.where(F.col("InvoiceId").isNotNull())
        .select("InvoiceId", "InvoiceLineId")
        .distinct()
        .groupBy("InvoiceId")
        .agg(F.count("InvoiceLineId").alias("_lines"))
    )
    return (
        invoice.select("InvoiceId")
        .join(per_invoice, "InvoiceId", "left")
        .groupBy(F.coalesce("_lines", F.lit(0)).alias("Lines"))
        .agg(F.count(F.lit(1)).alias("Invoices"))
    )


# -- reference SQL, over views named after the staging tables ------------------

REVENUE_BY_MONTH_SQL = """
SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, COUNT(*) AS Invoices, SUM(Total) AS TotalRevenue
FROM invoice GROUP BY 1
"""

REVENUE_BY_COUNTRY_QUARTER_SQL = """
SELECT BillingCountry AS Country,
       CAST(year(InvoiceDate) AS VARCHAR) || '-' || CAST(quarter(InvoiceDate) AS VARCHAR) AS YearQ,
       COUNT(*) AS Invoices, SUM(Total) AS TotalRevenue
FROM invoice GROUP BY 1, 2
"""

REVENUE_ROLLUP_COUNTRY_CITY_SQL = """
SELECT 'city' AS Level, BillingCountry AS Country, BillingCity AS City, COUNT(*) AS Invoices, SUM(Total) AS TotalRevenue
FROM invoice GROUP BY BillingCountry, BillingCity
UNION ALL
SELECT 'country', BillingCountry, NULL, COUNT(*), SUM(Total) FROM invoice GROUP BY BillingCountry
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), SUM(Total) FROM invoice
"""

RUNNING_REVENUE_SQL = """
WITH d AS (
  SELECT CAST(InvoiceDate AS DATE) AS Day, COALESCE(SUM(Total), 0) AS DayRevenue
  FROM invoice WHERE InvoiceDate IS NOT NULL GROUP BY 1
)
SELECT Day, DayRevenue, SUM(DayRevenue) OVER (ORDER BY Day) AS CumulativeRevenue FROM d
"""

REVENUE_GROWTH_QOQ_SQL = """
WITH q AS (
  SELECT year(InvoiceDate) * 4 + quarter(InvoiceDate) - 1 AS qi,
         CAST(year(InvoiceDate) AS VARCHAR) || '-' || CAST(quarter(InvoiceDate) AS VARCHAR) AS YearQ,
         COALESCE(SUM(Total), 0) AS TotalRevenue
  FROM invoice WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
)
SELECT a.YearQ, a.TotalRevenue, b.TotalRevenue AS PreviousRevenue,
       CASE WHEN b.TotalRevenue IS NULL OR b.TotalRevenue = 0 THEN NULL
            ELSE (a.TotalRevenue - b.TotalRevenue) / b.TotalRevenue END AS Growth
FROM q a LEFT JOIN q b ON b.qi = a.qi - 1
"""

REVENUE_BY_SUPPORT_REP_SQL = """
WITH pairs AS (SELECT DISTINCT CustomerId, SupportRepId FROM store_customer WHERE SupportRepId IS NOT NULL),
names AS (
  SELECT EmployeeId,
         CASE WHEN COUNT(DISTINCT (FirstName, LastName)) = 1
                   AND COUNT(*) = COUNT(FirstName) AND COUNT(*) = COUNT(LastName)
              THEN MIN(FirstName) || ' ' || MIN(LastName) END AS SupportRepName
  FROM employee GROUP BY EmployeeId
)
SELECT p.SupportRepId, n.SupportRepName, COUNT(*) AS Invoices, SUM(i.Total) AS TotalRevenue
FROM invoice i JOIN pairs p ON i.CustomerId = p.CustomerId
LEFT JOIN names n ON n.EmployeeId = p.SupportRepId
GROUP BY p.SupportRepId, n.SupportRepName
"""

LINE_REVENUE_BY_GENRE_SQL = """
SELECT g.Name AS Genre, COUNT(*) AS Lines, CAST(SUM(l.Quantity) AS BIGINT) AS TotalTracksSold,
       SUM(l.UnitPrice * l.Quantity) AS Revenue
FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
GROUP BY g.Name
"""

REVENUE_BY_MEDIA_TYPE_SQL = """
SELECT m.Name AS MediaType, CAST(SUM(l.Quantity) AS BIGINT) AS TotalTracksSold,
       SUM(l.UnitPrice * l.Quantity) AS Revenue
FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId JOIN media_type m ON t.MediaTypeId = m.MediaTypeId
GROUP BY m.Name
"""

TOP_TRACKS_SQL = """
WITH s AS (
  SELECT TrackId, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line WHERE TrackId IS NOT NULL GROUP BY TrackId
)
SELECT s.TrackId, t.Name, s.TotalTracksSold FROM s LEFT JOIN track t ON s.TrackId = t.TrackId
ORDER BY s.TotalTracksSold DESC, s.TrackId ASC LIMIT 20
"""

TOP_ARTISTS_BY_REVENUE_SQL = """
SELECT ar.Name AS Artist, COALESCE(SUM(l.UnitPrice * l.Quantity), 0) AS Revenue,
       CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
JOIN album al ON t.AlbumId = al.AlbumId JOIN artist ar ON al.ArtistId = ar.ArtistId
GROUP BY ar.Name
ORDER BY Revenue DESC, Artist ASC NULLS LAST LIMIT 10
"""

TOP_ALBUMS_PER_GENRE_SQL = """
WITH s AS (
  SELECT g.Name AS Genre, al.AlbumId, al.Title AS Album, CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
  JOIN genre g ON t.GenreId = g.GenreId JOIN album al ON t.AlbumId = al.AlbumId
  GROUP BY g.Name, al.AlbumId, al.Title
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Genre ORDER BY TotalTracksSold DESC, AlbumId ASC) AS INTEGER) AS Rank FROM s
)
SELECT Genre, Rank, AlbumId, Album, TotalTracksSold FROM r WHERE Rank <= 3
"""

BEST_TRACK_PER_COUNTRY_SQL = """
WITH s AS (
  SELECT i.BillingCountry AS Country, l.TrackId, CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
  WHERE l.TrackId IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY Country ORDER BY TotalTracksSold DESC, TrackId ASC) AS rn FROM s
)
SELECT Country, TrackId, TotalTracksSold FROM r WHERE rn = 1
"""

GENRE_TREND_BY_QUARTER_SQL = """
SELECT CAST(year(i.InvoiceDate) AS VARCHAR) || '-' || CAST(quarter(i.InvoiceDate) AS VARCHAR) AS YearQ,
       g.Name AS Genre, CAST(SUM(l.Quantity) AS BIGINT) AS TotalTracksSold, SUM(l.UnitPrice * l.Quantity) AS Revenue
FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
JOIN track t ON l.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
GROUP BY 1, 2
"""

ARTIST_SALES_BY_YEAR_SQL = """
SELECT CAST(year(i.InvoiceDate) AS INTEGER) AS Year, ar.Name AS Artist,
       CAST(SUM(l.Quantity) AS BIGINT) AS TotalTracksSold, SUM(l.UnitPrice * l.Quantity) AS Revenue
FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
JOIN track t ON l.TrackId = t.TrackId JOIN album al ON t.AlbumId = al.AlbumId
JOIN artist ar ON al.ArtistId = ar.ArtistId
GROUP BY 1, 2
"""

GENRE_RANK_BY_YEAR_SQL = """
WITH s AS (
  SELECT CAST(year(i.InvoiceDate) AS INTEGER) AS Year, g.Name AS Genre,
         CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN track t ON l.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
  WHERE i.InvoiceDate IS NOT NULL GROUP BY 1, 2
)
SELECT Year, Genre, TotalTracksSold,
       CAST(rank() OVER (PARTITION BY Year ORDER BY TotalTracksSold DESC) AS INTEGER) AS Rank
FROM s
"""

GENRE_SHARE_BY_COUNTRY_SQL = """
WITH s AS (
  SELECT i.BillingCountry AS Country, g.Name AS Genre, CAST(COALESCE(SUM(l.Quantity), 0) AS BIGINT) AS TotalTracksSold
  FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
  JOIN track t ON l.TrackId = t.TrackId JOIN genre g ON t.GenreId = g.GenreId
  GROUP BY 1, 2
)
SELECT Country, Genre, TotalTracksSold,
       CASE WHEN SUM(TotalTracksSold) OVER (PARTITION BY Country) = 0 THEN NULL
            ELSE TotalTracksSold / SUM(TotalTracksSold) OVER (PARTITION BY Country) END AS Share
FROM s
"""

TOP_ALBUM_PER_TOP_ARTIST_SQL = """
WITH a AS (
  SELECT ar.Name AS Artist, al.Title AS Album, SUM(l.Quantity) AS units
  FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
  JOIN album al ON t.AlbumId = al.AlbumId JOIN artist ar ON al.ArtistId = ar.ArtistId
  GROUP BY 1, 2
), top_artists AS (
  SELECT Artist, SUM(units) AS ArtistTracksSold FROM a GROUP BY Artist
  ORDER BY ArtistTracksSold DESC NULLS LAST, Artist ASC NULLS LAST LIMIT 10
), best AS (
  SELECT Artist, Album, units,
         row_number() OVER (PARTITION BY Artist ORDER BY units DESC NULLS LAST, Album ASC NULLS LAST) AS rn
  FROM a
)
SELECT t.Artist, CAST(t.ArtistTracksSold AS BIGINT) AS ArtistTracksSold, b.Album, CAST(b.units AS BIGINT) AS AlbumTracksSold
FROM top_artists t JOIN best b ON t.Artist IS NOT DISTINCT FROM b.Artist AND b.rn = 1
"""

PRICE_DRIFT_SQL = """
SELECT l.TrackId, t.UnitPrice AS ListPrice, COUNT(*) AS Lines, MIN(l.UnitPrice) AS MinPrice, MAX(l.UnitPrice) AS MaxPrice
FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
WHERE l.UnitPrice IS NOT NULL AND t.UnitPrice IS NOT NULL AND abs(l.UnitPrice - t.UnitPrice) >= 0.005
GROUP BY l.TrackId, t.UnitPrice
"""

PLAYLIST_SALES_SQL = """
WITH m AS (SELECT DISTINCT PlaylistId, TrackId FROM playlist_track),
s AS (
  SELECT m.PlaylistId, SUM(l.Quantity) AS units, SUM(l.UnitPrice * l.Quantity) AS rev
  FROM m JOIN invoice_line l ON l.TrackId = m.TrackId GROUP BY m.PlaylistId
)
SELECT p.PlaylistId, p.Name, CAST(COALESCE(s.units, 0) AS BIGINT) AS TotalTracksSold, COALESCE(s.rev, 0) AS Revenue
FROM playlist p LEFT JOIN s ON p.PlaylistId = s.PlaylistId
"""

INVOICE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_line WHERE InvoiceId IS NOT NULL),
s AS (SELECT InvoiceId, SUM(UnitPrice * Quantity) AS LineTotal, COUNT(DISTINCT InvoiceLineId) AS Lines FROM l GROUP BY InvoiceId),
j AS (
  SELECT i.InvoiceId, i.Total, s.LineTotal, COALESCE(s.Lines, 0) AS Lines
  FROM invoice i LEFT JOIN s ON i.InvoiceId = s.InvoiceId
)
SELECT InvoiceId, Total, LineTotal, Lines, Total - LineTotal AS Difference FROM j
WHERE Total IS NULL OR LineTotal IS NULL OR round(Total, 2) <> round(LineTotal, 2)
"""

INVOICE_SIZE_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT InvoiceId, COUNT(DISTINCT InvoiceLineId) AS n FROM invoice_line WHERE InvoiceId IS NOT NULL GROUP BY InvoiceId
)
SELECT COALESCE(l.n, 0) AS Lines, COUNT(*) AS Invoices
FROM invoice i LEFT JOIN l ON i.InvoiceId = l.InvoiceId GROUP BY 1
"""


# -- runners -------------------------------------------------------------------


def run_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_month(Store(spark, root).invoice)


def run_revenue_by_country_quarter(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_country_quarter(Store(spark, root).invoice)


def run_revenue_rollup_country_city(spark: SparkSession, root: str) -> DataFrame:
    return revenue_rollup_country_city(Store(spark, root).invoice)


def run_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return running_revenue(Store(spark, root).invoice)


def run_revenue_growth_qoq(spark: SparkSession, root: str) -> DataFrame:
    return revenue_growth_qoq(Store(spark, root).invoice)


def run_revenue_by_support_rep(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return revenue_by_support_rep(s.invoice, s.customer, s.employee)


def run_line_revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return line_revenue_by_genre(s.invoice_line, s.track, s.genre)


def run_revenue_by_media_type(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return revenue_by_media_type(s.invoice_line, s.track, s.media_type)


def run_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return top_tracks(s.invoice_line, s.track)


def run_top_artists_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return top_artists_by_revenue(s.invoice_line, s.track, s.album, s.artist)


def run_top_albums_per_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return top_albums_per_genre(s.invoice_line, s.track, s.album, s.genre)


def run_best_track_per_country(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return best_track_per_country(s.invoice_line, s.invoice)


def run_genre_trend_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return genre_trend_by_quarter(s.invoice_line, s.invoice, s.track, s.genre)


def run_artist_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return artist_sales_by_year(s.invoice_line, s.invoice, s.track, s.album, s.artist)


def run_genre_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return genre_rank_by_year(s.invoice_line, s.invoice, s.track, s.genre)


def run_genre_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return genre_share_by_country(s.invoice_line, s.invoice, s.track, s.genre)


def run_top_album_per_top_artist(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return top_album_per_top_artist(s.invoice_line, s.track, s.album, s.artist)


def run_price_drift(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return price_drift(s.invoice_line, s.track)


def run_playlist_sales(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return playlist_sales(s.playlist, s.playlist_track, s.invoice_line)


def run_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return invoice_reconciliation(s.invoice, s.invoice_line)


def run_invoice_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return invoice_size_distribution(s.invoice, s.invoice_line)
