"""Data-quality checks over the staging tables: orphans, copies, conflicting
versions, completeness and spelling variants.

Each check reduces a table with one aggregate (counting per value or per
whole row with a map-side combine) and the per-table results are unioned;
nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.operators.ranking import with_prefix_max
from encore.schemas import BY_STORED, TEXT
from encore.sources.tables import Store

# (child table, child column, parent table, parent column)
RELATIONS = (
    ("album", "ArtistId", "artist", "ArtistId"),
    ("track", "AlbumId", "album", "AlbumId"),
    ("track", "MediaTypeId", "media_type", "MediaTypeId"),
    ("track", "GenreId", "genre", "GenreId"),
    ("invoice_line", "TrackId", "track", "TrackId"),
    ("invoice_line", "InvoiceId", "invoice", "InvoiceId"),
    ("playlist_track", "TrackId", "track", "TrackId"),
    ("playlist_track", "PlaylistId", "playlist", "PlaylistId"),
    ("invoice", "CustomerId", "store_customer", "CustomerId"),
    ("store_customer", "SupportRepId", "employee", "EmployeeId"),
    ("employee", "ReportsTo", "employee", "EmployeeId"),
)

TABLES = (
    "genre", "media_type", "playlist", "employee", "artist", "album", "track",
    "playlist_track", "store_customer", "invoice", "invoice_line",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: rows and distinct values pointing nowhere, and NULLs.

    The child is first counted per value, so a hot value is one row before
    the anti join against the parent's distinct keys.
    """
    parts = []
    for child, col, parent, pcol in RELATIONS:
        per_value = tables[child].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = (
            tables[parent].select(F.col(pcol).alias("_v")).where(F.col("_v").isNotNull())
            .distinct().withColumn("_found", F.lit(True))
        )
        marked = per_value.join(keys, "_v", "left")
        orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
        parts.append(
            marked.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("OrphanRows"),
                F.count_if(orphan).cast("bigint").alias("OrphanKeys"),
                F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("NullRows"),
            ).select(F.lit(f"{child}.{col}").alias("Relation"), "OrphanRows", "OrphanKeys", "NullRows")
        )
    return _union(parts)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and extra copies per table, from one aggregate each."""
    parts = []
    for name in TABLES:
        df = tables[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("DistinctRows")).select(
                F.lit(name).alias("TableName"),
                F.coalesce("Rows", F.lit(0)).cast("bigint").alias("Rows"),
                F.col("DistinctRows").cast("bigint").alias("DistinctRows"),
                (F.coalesce("Rows", F.lit(0)) - F.col("DistinctRows")).cast("bigint").alias("ExtraCopies"),
            )
        )
    return _union(parts)


def conflicting_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids with more than one distinct record in tables keyed by their first column."""
    parts = []
    for name in TABLES:
        if name == "playlist_track":
            continue
        df = tables[name]
        key = df.columns[0]
        versions = (
            df.where(F.col(key).isNotNull())
            .distinct()
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("Versions"))
            .where(F.col("Versions") > 1)
        )
        parts.append(versions.select(F.lit(name).alias("TableName"), F.col(key).cast("bigint").alias("Id"), "Versions"))
    return _union(parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blank texts of every column of every table.

    One aggregate per table counts all its columns at once; ``stack`` then
    turns the one wide row into one row per column.
    """
    parts = []
    for name in TABLES:
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            if isinstance(field.dataType, StringType):
                aggs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"_e{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"_e{i}"))
        wide = df.agg(*aggs)
        n = len(df.columns)
        pairs = ", ".join(f"'{f.name}', _n{i}, _e{i}" for i, f in enumerate(df.schema.fields))
        long = wide.selectExpr("_rows", f"stack({n}, {pairs}) AS (ColumnName, Nulls, EmptyText)")
        parts.append(
            long.select(
                F.lit(name).alias("TableName"),
                "ColumnName",
                F.col("_rows").cast("bigint").alias("Rows"),
                F.col("Nulls").cast("bigint").alias("Nulls"),
                F.col("EmptyText").cast("bigint").alias("EmptyText"),
            )
        )
    return _union(parts)


def country_name_variants(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or surrounding white space."""
    spellings = invoice.select(
        F.col("BillingCountry").alias("Spelling"), F.lit(1).alias("_inv"), F.lit(0).alias("_cust")
    ).unionByName(customer.select(F.col("Country").alias("Spelling"), F.lit(0).alias("_inv"), F.lit(1).alias("_cust")))
    per_spelling = (
        spellings.where(F.col("Spelling").isNotNull())
        .groupBy("Spelling")
        .agg(F.sum("_inv").cast("bigint").alias("InvoiceRows"), F.sum("_cust").cast("bigint").alias("CustomerRows"))
        .withColumn("Normalised", F.lower(F.regexp_replace("Spelling", r"^\s+|\s+$", "")))
    )
    shared = (
        per_spelling.groupBy(F.col("Normalised").alias("_norm"))
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
    )
    return per_spelling.join(shared, F.col("Normalised") == F.col("_norm")).select(
        "Normalised", "Spelling", "InvoiceRows", "CustomerRows"
    )


def late_invoices(invoice: DataFrame) -> DataFrame:
    """Invoices dated before some invoice with a lower id: late deliveries.

    LatestEarlierDate is the latest InvoiceDate among all invoices with a
    smaller InvoiceId, and LagDays how far (in days with fractions) this
    invoice's date lies before it.  Found with a distributed running
    maximum in id order.
    """
    dated = invoice.where(F.col("InvoiceId").isNotNull()).select("InvoiceId", "InvoiceDate")
    with_prev = with_prefix_max(dated, "InvoiceId", "InvoiceDate", "LatestEarlierDate")
    lag = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("LatestEarlierDate")) / F.lit(86_400_000_000.0)
    return with_prev.where(F.col("InvoiceDate") < F.col("LatestEarlierDate")).select(
        "InvoiceId", "InvoiceDate", "LatestEarlierDate", lag.alias("LagDays")
    )


def _tables(store: Store) -> dict[str, DataFrame]:
    return {name: store.table(name) for name in TABLES}


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS Relation,
       CAST(COUNT(*) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS OrphanRows,
       CAST(COUNT(DISTINCT x.{cc}) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS OrphanKeys,
       CAST(COUNT(*) FILTER (WHERE x.{cc} IS NULL) AS BIGINT) AS NullRows
FROM {c} x"""
    for c, cc, p, pc in RELATIONS
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TableName, (SELECT COUNT(*) FROM {t}) AS Rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS DistinctRows,
       (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS ExtraCopies"""
    for t in TABLES
)

_FIRST_COLUMN = {
    "genre": "GenreId", "media_type": "MediaTypeId", "playlist": "PlaylistId", "employee": "EmployeeId",
    "artist": "ArtistId", "album": "AlbumId", "track": "TrackId", "store_customer": "CustomerId",
    "invoice": "InvoiceId", "invoice_line": "InvoiceLineId",
}

CONFLICTING_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TableName, {k} AS Id, COUNT(*) AS Versions
FROM (SELECT DISTINCT * FROM {t} WHERE {k} IS NOT NULL) GROUP BY {k} HAVING COUNT(*) > 1"""
    for t, k in _FIRST_COLUMN.items()
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TableName, '{c.name}' AS ColumnName, COUNT(*) AS Rows,
       COUNT(*) FILTER (WHERE {c.name} IS NULL) AS Nulls,
       {f"COUNT(*) FILTER (WHERE regexp_matches({c.name}, '^\\s*$'))" if c.dtype == TEXT else "CAST(0 AS BIGINT)"} AS EmptyText
FROM {t}"""
    for t in TABLES
    for c in BY_STORED[t].columns
)

COUNTRY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT BillingCountry AS Spelling, 1 AS inv, 0 AS cust FROM invoice WHERE BillingCountry IS NOT NULL
  UNION ALL
  SELECT Country, 0, 1 FROM store_customer WHERE Country IS NOT NULL
), g AS (
  SELECT Spelling, lower(regexp_replace(Spelling, '^\\s+|\\s+$', '', 'g')) AS Normalised,
         CAST(SUM(inv) AS BIGINT) AS InvoiceRows, CAST(SUM(cust) AS BIGINT) AS CustomerRows
  FROM s GROUP BY Spelling
)
SELECT Normalised, Spelling, InvoiceRows, CustomerRows FROM g
WHERE Normalised IN (SELECT Normalised FROM g GROUP BY Normalised HAVING COUNT(*) >= 2)
"""


LATE_INVOICES_SQL = """
WITH w AS (
  SELECT InvoiceId, InvoiceDate,
         MAX(InvoiceDate) OVER (ORDER BY InvoiceId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS LatestEarlierDate
  FROM invoice WHERE InvoiceId IS NOT NULL
)
SELECT InvoiceId, InvoiceDate, LatestEarlierDate,
       (epoch_us(LatestEarlierDate) - epoch_us(InvoiceDate)) / 86400000000.0 AS LagDays
FROM w WHERE InvoiceDate < LatestEarlierDate
"""


def run_late_invoices(spark: SparkSession, root: str) -> DataFrame:
    return late_invoices(Store(spark, root).invoice)


def run_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return orphan_references(_tables(Store(spark, root)))


def run_duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report(_tables(Store(spark, root)))


def run_conflicting_keys(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_keys(_tables(Store(spark, root)))


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_tables(Store(spark, root)))


def run_country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return country_name_variants(s.invoice, s.customer)
