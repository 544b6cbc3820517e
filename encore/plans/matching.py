"""Customers behind invoices that were typed in by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.similarity import plain, similar_texts
from encore.sources.tables import Store

NAME_AND_ADDRESS = ("FirstName", "LastName", "Address", "City")


def customer_name_matches(orders: DataFrame, customers: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Customers whose name and address resemble those on an invoice, with how much.

    All versions of a customer and all changes of an invoice take part, and the best pair counts.
    """
    text = plain(*[F.col(c) for c in NAME_AND_ADDRESS]).alias("text")
    # Most changes of invoices carry no name; they would all meet on one empty text.
    typed = orders.select("InvoiceId", text).where("text != ''").distinct()
    known = customers.select("CustomerId", text).distinct()
    pairs = similar_texts(typed, known, "text", min_similarity)
    return (
        pairs.join(typed.withColumnRenamed("text", "Left"), "Left")
        .join(known.withColumnRenamed("text", "Right"), "Right")
        .groupBy("InvoiceId", "CustomerId")
        .agg(F.max("Similarity").alias("Similarity"))
    )


CUSTOMER_NAME_MATCHES_SQL = r"""
WITH texts AS (
  SELECT DISTINCT kind, id, trim(regexp_replace(lower(concat_ws(' ', FirstName, LastName, Address, City)), ' +', ' ', 'g'), ' ') AS t
  FROM (SELECT 'order' AS kind, InvoiceId AS id, FirstName, LastName, Address, City FROM invoice_change
        UNION ALL SELECT 'customer', CustomerId, FirstName, LastName, Address, City FROM store_customer)
), sets AS (
  SELECT kind, id, list_distinct(list_transform(range(1, length(t) - 1), lambda i: substring(t, i, 3))) AS p
  FROM texts WHERE length(t) >= 3
), pairs AS (
  SELECT o.id AS InvoiceId, c.id AS CustomerId, len(list_intersect(o.p, c.p)) AS both_have, len(o.p) + len(c.p) AS total
  FROM sets o JOIN sets c ON o.kind = 'order' AND c.kind = 'customer'
)
SELECT InvoiceId, CustomerId, max(both_have / (total - both_have)) AS Similarity
FROM pairs WHERE both_have / (total - both_have) >= 0.6 GROUP BY ALL
"""


def run_customer_name_matches(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return customer_name_matches(s.table("invoice_change"), s.customer)
