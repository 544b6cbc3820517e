"""Sold prices against the list prices of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.asof import as_of
from encore.sources.tables import Store


def price_at_sale(invoice_line: DataFrame, invoice: DataFrame, price_change: DataFrame) -> DataFrame:
    """The list price in force when each line was sold, to tell discounts from later price changes.

    Copies of a line count once.  The list price is NULL for lines without a dated invoice or a
    track, and for tracks without a price at that time.
    """
    lines = invoice_line.select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice").distinct()
    sold = lines.join(invoice.select("InvoiceId", "InvoiceDate"), "InvoiceId", "left").drop("InvoiceId")
    prices = price_change.withColumnRenamed("UnitPrice", "ListPrice")
    return as_of(sold, prices, "TrackId", "InvoiceDate", "ValidFrom", "ChangeId", "ListPrice").select(
        "InvoiceLineId", "TrackId", "InvoiceDate", "UnitPrice", "ListPrice_asof"
    ).withColumnRenamed("ListPrice_asof", "ListPrice")


PRICE_AT_SALE_SQL = """
WITH sold AS (
  SELECT DISTINCT l.InvoiceLineId, l.TrackId, i.InvoiceDate, l.UnitPrice
  FROM invoice_line l LEFT JOIN invoice i ON l.InvoiceId = i.InvoiceId
), prices AS (
  SELECT TrackId, ValidFrom, UnitPrice FROM price_change
  QUALIFY row_number() OVER (PARTITION BY TrackId, ValidFrom ORDER BY ChangeId DESC) = 1
)
SELECT s.InvoiceLineId, s.TrackId, s.InvoiceDate, s.UnitPrice, p.UnitPrice AS ListPrice
FROM sold s ASOF LEFT JOIN prices p ON s.TrackId = p.TrackId AND s.InvoiceDate >= p.ValidFrom
"""


def run_price_at_sale(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return price_at_sale(s.invoice_line, s.invoice, s.table("price_change"))
