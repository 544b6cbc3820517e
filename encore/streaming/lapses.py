"""Signal customers who have bought nothing for a set time, while invoices stream in.

A purchase is followed by a lapse if the customer's next one comes too late or not at all.  Only
purchases of the months around a change can gain or lose a lapse, so purchases and
their lapses are kept by calendar month.  A batch judges anew the months that its
invoices reach back to, and those whose deadlines have passed since the batch before;
older months are neither read nor written.  An invoice that comes years late is just a batch
that reaches further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.schemas import INVOICE
from encore.session import materialize
from encore.sources.tables import table_path
from encore.sources.warehouse import Warehouse
from encore.streaming.common import BATCH, drain, job_folder, read_output, read_stream, write_batch_partition

PURCHASES = f"CustomerId long, InvoiceDate timestamp_ntz, Month date, {BATCH} long"
CLOCK = f"Latest timestamp_ntz, {BATCH} long"
JUDGED = "CustomerId long, LastPurchase timestamp_ntz, LapsedAt timestamp_ntz, Lapsed boolean, Month date"

SIGNAL = ("CustomerId", "LastPurchase", "LapsedAt")

TABLE = "PurchaseLapse"
VIEW = "LapsedCustomer"


def judge(purchases: DataFrame, days: int, latest) -> DataFrame:
    """Each distinct purchase, and whether the customer had lapsed after it by ``latest``."""
    timeline = Window.partitionBy("CustomerId").orderBy("InvoiceDate")
    deadline = F.col("InvoiceDate") + F.expr(f"interval {days} days")
    following = F.lead("InvoiceDate").over(timeline)
    lapsed = (following.isNull() | (following > deadline)) & (deadline < F.lit(latest).cast("timestamp_ntz"))
    return purchases.select("CustomerId", "InvoiceDate", "Month").distinct().select(
        "CustomerId", F.col("InvoiceDate").alias("LastPurchase"), deadline.alias("LapsedAt"), lapsed.alias("Lapsed"), "Month"
    )


def lapsed_customers_stream(
    spark: SparkSession, source: str, days: int = 180, max_files: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Customers without a purchase in the ``days`` days after ``LastPurchase``.

    A lapse is signalled by the first batch that brings any customer's invoice from after
    ``LapsedAt``.  A late invoice that disproves it takes it back.  The view ``LapsedCustomer`` shows
    the present signals.  A batch that runs again after a stop writes the same rows again.
    """
    folder = job_folder(spark, f"lapsed_customers_{days}", source)
    warehouse = warehouse or Warehouse(spark)
    month = F.trunc("InvoiceDate", "month").alias("Month")

    def signal(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.where("CustomerId is not null and InvoiceDate is not null").select("CustomerId", "InvoiceDate", month).distinct())
        write_batch_partition(new, f"{folder}/purchases", batch_id, "Month")
        before = read_output(spark, f"{folder}/clock", CLOCK).where(F.col(BATCH) < batch_id).agg(F.max("Latest")).first()[0]
        clock = new.agg(F.greatest(F.max("InvoiceDate"), F.lit(before).cast("timestamp_ntz")).alias("Latest"))
        write_batch_partition(clock, f"{folder}/clock", batch_id)
        latest = clock.first()[0]
        # From the first purchase whose deadline or next purchase may have changed, month by month.
        reach = F.expr(f"interval {days} days")
        touched = new.select(F.explode(F.sequence(F.trunc((F.col("InvoiceDate") - reach).cast("date"), "month"), "Month", F.expr("interval 1 month"))).alias("Month"))
        passed = spark.range(1 if before else 0).select(
            F.explode(F.sequence(F.trunc((F.lit(before).cast("timestamp_ntz") - reach).cast("date"), "month"),
                                 F.trunc((F.lit(latest).cast("timestamp_ntz") - reach).cast("date"), "month"), F.expr("interval 1 month"))).alias("Month")
        )
        judged = [r[0] for r in touched.unionByName(passed).distinct().collect()]
        needed = spark.createDataFrame([(m,) for m in judged], "Month date").select(
            F.explode(F.sequence("Month", F.trunc(F.last_day("Month") + F.lit(days), "month"), F.expr("interval 1 month"))).alias("Month")
        )
        read = [r[0] for r in needed.distinct().collect()]
        purchases = read_output(spark, f"{folder}/purchases", PURCHASES).where(F.col("Month").isin(read) & (F.col(BATCH) <= batch_id))
        result = judge(purchases, days, latest).where(F.col("Month").isin(judged))
        result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Month").parquet(f"{folder}/judged")
        publish()

    def publish() -> DataFrame:
        judged = read_output(spark, f"{folder}/judged", JUDGED)
        warehouse.register(TABLE, f"{folder}/judged", judged.drop("Month").schema)
        present = f"SELECT {', '.join(SIGNAL)} FROM {warehouse.qualified(TABLE)} WHERE Lapsed"
        spark.sql(f"CREATE OR REPLACE VIEW {warehouse.qualified(VIEW)} AS {present}")
        return judged.where("Lapsed").select(*SIGNAL)

    drain(
        read_stream(spark, source, INVOICE.schema, max_files)
        .writeStream.foreachBatch(signal)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return publish()


LAPSED_CUSTOMERS_SQL = """
SELECT CustomerId, InvoiceDate AS LastPurchase, InvoiceDate + INTERVAL 180 DAY AS LapsedAt
FROM (SELECT *, lead(InvoiceDate) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate) AS following
      FROM (SELECT DISTINCT CustomerId, InvoiceDate FROM invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL))
WHERE (following IS NULL OR following > InvoiceDate + INTERVAL 180 DAY)
  AND InvoiceDate + INTERVAL 180 DAY < (SELECT max(InvoiceDate) FROM invoice WHERE CustomerId IS NOT NULL)
"""


def run_stream_lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    return lapsed_customers_stream(spark, table_path(root, "invoice"))
