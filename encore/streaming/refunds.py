"""Match refunds with their invoices while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.functions.calendar import wall_clock_as_utc
from encore.sources.tables import table_path
from encore.sources.warehouse import Warehouse
from encore.streaming.common import drain, job_folder, read_output, read_stream

FEED = "InvoiceId long, InvoiceDate timestamp_ntz, Total double, ReceivedAt timestamp_ntz"
CHANGES = "ChangeId long, InvoiceId long, ChangedAt timestamp_ntz, Operation string, Total double"
MATCHES = "RefundId long, InvoiceId long, RefundedAt timestamp_ntz, Amount double, Matched boolean, InvoiceTotal double"

TABLE = "RefundMatch"


def refunds_of(changes: DataFrame) -> DataFrame:
    return changes.where("Operation = 'refund'").select(
        F.col("ChangeId").alias("RefundId"), "InvoiceId", F.col("ChangedAt").alias("RefundedAt"), F.col("Total").alias("Amount")
    )


def refund_matching_stream(
    spark: SparkSession,
    changes_source: str,
    feed_source: str,
    days_before: int = 30,
    days_after: int = 2,
    lateness: str = "7 days",
    max_files: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refunds with the invoice received up to 30 days before them or 2 days after, if there is one.

    Both sides are kept only while a partner may still come: the time limits, with the watermarks on
    both streams, tell Spark when to let go of an invoice, and when a refund is decided
    without one.  Rows may come out of order by up to ``lateness``.  Copies of a refund share
    all values and count once.  Decided refunds are added to the table ``RefundMatch``.

    Returns one row per refund.  One that is still waiting when the streams are drained is shown as
    unmatched; if its invoice comes later, the next result shows it as matched.
    """
    folder = job_folder(spark, "refund_matching", f"{changes_source} {feed_source}")
    out = f"{folder}/output"
    refunds = (
        refunds_of(read_stream(spark, changes_source, StructType.fromDDL(CHANGES), max_files))
        .withColumn("_refunded", wall_clock_as_utc(F.col("RefundedAt")))
        .withWatermark("_refunded", lateness)
        .dropDuplicates(["RefundId", "_refunded"])
    )
    invoices = (
        read_stream(spark, feed_source, StructType.fromDDL(FEED), max_files)
        .select(F.col("InvoiceId").alias("_invoice"), F.col("Total").alias("InvoiceTotal"), wall_clock_as_utc(F.col("ReceivedAt")).alias("_received"))
        .withWatermark("_received", lateness)
    )
    in_time = F.expr(
        f"InvoiceId = _invoice and _received >= _refunded - interval {days_before} days and _received <= _refunded + interval {days_after} days"
    )
    matches = refunds.join(invoices, in_time, "left_outer").select(
        "RefundId", "InvoiceId", "RefundedAt", "Amount", F.col("_invoice").isNotNull().alias("Matched"), "InvoiceTotal"
    )
    warehouse = warehouse or Warehouse(spark)
    warehouse.register(TABLE, out, StructType.fromDDL(MATCHES))
    drain(
        matches.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    decided = read_output(spark, out, MATCHES)
    spark.catalog.refreshTable(warehouse.qualified(TABLE))
    waiting = refunds_of(spark.read.schema(CHANGES).parquet(changes_source)).distinct().join(decided, "RefundId", "left_anti")
    return decided.unionByName(waiting.withColumns({"Matched": F.lit(False), "InvoiceTotal": F.lit(None).cast("double")}))


REFUND_MATCHING_SQL = """
SELECT r.*, f.InvoiceId IS NOT NULL AS Matched, f.Total AS InvoiceTotal
FROM (SELECT DISTINCT ChangeId AS RefundId, InvoiceId, ChangedAt AS RefundedAt, Total AS Amount
      FROM invoice_change WHERE Operation = 'refund') r
LEFT JOIN invoice_feed f ON f.InvoiceId = r.InvoiceId
  AND f.ReceivedAt BETWEEN r.RefundedAt - INTERVAL 30 DAY AND r.RefundedAt + INTERVAL 2 DAY
"""


def run_stream_refund_matching(spark: SparkSession, root: str) -> DataFrame:
    return refund_matching_stream(spark, table_path(root, "invoice_change"), table_path(root, "invoice_feed"))
