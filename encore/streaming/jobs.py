"""The streaming jobs.  Each ``*_stream`` function starts (or resumes) a
query, drains what is available and returns the job's result read back from
its output."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType

from encore.functions import as_money, money_total, week_start, year_quarter
from encore.functions.calendar import wall_clock_as_utc
from encore.plans.loads import REJECTS_TABLE, rejects_of
from encore.schemas import INVOICE, INVOICE_LINE, LANDING_LINE, STAGING
from encore.session import materialize
from encore.sources.landing import parse_landing, typed_rows
from encore.sources.tables import Store, table_path
from encore.sources.warehouse import Warehouse
from encore.streaming.common import (
    BATCH,
    drain,
    job_folder,
    read_output,
    read_stream,
    write_batch_partition,
)

COUNTS = StructType(
    [StructField("TableName", StringType()), StructField("Accepted", LongType()), StructField("Rejected", LongType())]
)

#: Stored lines are partitioned by id, this many to a range.
IDS_PER_RANGE = 1 << 22
RANGE = "_range"


def landing_ingest_stream(
    spark: SparkSession, source: str, max_files: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append landing lines to the staging tables as they arrive.

    Each micro-batch is parsed once (cached for the batch); its accepted rows are
    appended to the staging tables, beside the rows of other jobs, and its rejects to
    quarantine.  Every append carries the batch's name, so a replay after a stop stores
    nothing twice.  Returns accepted and rejected lines per staging table over
    everything ingested so far.
    """
    folder = job_folder(spark, "landing_ingest", source)
    warehouse = warehouse or Warehouse(spark)
    for table in STAGING:
        if not warehouse.exists(table.name):
            warehouse.reset(table.name, table.schema)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landing(batch).persist()
        name = f"{folder.rsplit('/', 1)[1]}-{batch_id}"
        outputs = {t.name: typed_rows(parsed, t) for t in STAGING} | {REJECTS_TABLE: rejects_of(parsed)}
        counts = parsed.groupBy("TableName").agg(
            F.count_if(F.col("Reason").isNull()).alias("Accepted"),
            F.count_if(F.col("Reason").isNotNull()).alias("Rejected"),
        )
        try:
            # The writes of one batch are independent jobs; submit them together.
            with ThreadPoolExecutor(max_workers=8) as pool:
                done = [pool.submit(warehouse.append, table, rows, name) for table, rows in outputs.items()]
                done.append(pool.submit(write_batch_partition, counts, f"{folder}/counts", batch_id))
                for future in done:
                    future.result()
        finally:
            parsed.unpersist()

    query = (
        read_stream(spark, source, LANDING_LINE, max_files)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    counts = read_output(spark, f"{folder}/counts", StructType([*COUNTS.fields, StructField(BATCH, LongType())]))
    totals = counts.groupBy("TableName").agg(F.sum("Accepted").alias("_a"), F.sum("Rejected").alias("_r"))
    names = spark.createDataFrame([(t.name,) for t in STAGING], "TableName string")
    return names.join(totals, "TableName", "left").select(
        "TableName",
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("Accepted"),
        F.coalesce("_r", F.lit(0)).cast("bigint").alias("Rejected"),
    )


def dedup_invoice_lines_stream(
    spark: SparkSession, source: str, max_files: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each invoice line once, however its copies spread over batches.

    Copies of a line are identical, so each micro-batch is first reduced
    with ``distinct()``: the map-side partial aggregate collapses copies
    before any shuffle, even when one line's copies are a third of the
    batch.  The batch's ids are then checked against the lines stored by
    earlier batches.  Those are partitioned by id range, and only the ranges
    that the batch touches are read.  New lines are written as the batch's own
    partitions.  A replayed batch ignores its own earlier partitions and overwrites
    them.  The table ``DeduplicatedInvoiceLine`` shows what is stored.
    """
    folder = job_folder(spark, "dedup_invoice_lines", source)
    out = f"{folder}/output"
    id_range = F.floor(F.col("InvoiceLineId") / IDS_PER_RANGE).alias(RANGE)
    stored_schema = StructType([*INVOICE_LINE.schema.fields, StructField(RANGE, LongType()), StructField(BATCH, LongType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("InvoiceLineId").isNotNull()).distinct()
        # Copies are identical, so one row per id remains; should two rows
        # share an id, the smallest row is kept.
        lines = lines.groupBy("InvoiceLineId").agg(F.min(F.struct(*INVOICE_LINE.column_names)).alias("_r")).select("_r.*")
        lines = materialize(lines.withColumn(RANGE, id_range))
        ranges = [r[0] for r in lines.select(RANGE).distinct().collect()]
        earlier = read_output(spark, out, stored_schema).where(F.col(RANGE).isin(ranges) & (F.col(BATCH) != batch_id))
        seen = earlier.select("InvoiceLineId").join(lines.select("InvoiceLineId"), "InvoiceLineId", "left_semi")
        write_batch_partition(lines.join(seen, "InvoiceLineId", "left_anti"), out, batch_id, RANGE)

    query = (
        read_stream(spark, source, INVOICE_LINE.schema, max_files)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    stored = read_output(spark, out, stored_schema).select(*INVOICE_LINE.column_names)
    (warehouse or Warehouse(spark)).register("DeduplicatedInvoiceLine", out, INVOICE_LINE.schema)
    return stored


def revenue_by_country_stream(
    spark: SparkSession, source: str, max_files: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Revenue per billing country, kept current as invoices stream in.

    A stateful aggregate in complete mode: the state holds one running
    fixed-point sum per country.  Each batch replaces the dashboard's table
    ``revenue_by_country``, whose readers see the old or the new version, never none.
    """
    folder = job_folder(spark, "revenue_by_country", source)
    out = f"{folder}/output"
    warehouse = warehouse or Warehouse(spark)
    schema = StructType([StructField("Country", StringType()), StructField("TotalRevenue", DoubleType()), StructField(BATCH, LongType())])
    per_country = (
        read_stream(spark, source, INVOICE.schema, max_files)
        .groupBy(F.col("BillingCountry").alias("Country"))
        .agg(money_total("Total").alias("_rev"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select("Country", as_money("_rev").alias("TotalRevenue")), out, batch_id)
        warehouse.replace("revenue_by_country", latest())

    def latest() -> DataFrame:
        batches = read_output(spark, out, schema)
        last = batches.agg(F.max(BATCH)).first()[0]
        return batches.where(F.col(BATCH) == last).drop(BATCH)

    query = (
        per_country.writeStream.foreachBatch(publish)
        .outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return latest()


def track_sales_weekly_stream(
    spark: SparkSession, lines_source: str, invoice: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Weekly units per track from streamed lines and the static invoices.

    Each micro-batch is joined with the invoices and summed per (week,
    track); the partial sums are appended as the batch's partition and
    added up when read.  No state grows with the weeks, and a late line
    adds to its week whenever it arrives.
    """
    folder = job_folder(spark, "track_sales_weekly", lines_source)
    out = f"{folder}/output"
    dated = invoice.where(F.col("InvoiceDate").isNotNull()).select(
        "InvoiceId", week_start(F.col("InvoiceDate")).alias("WeekStart")
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.where(F.col("TrackId").isNotNull())
            .join(dated, "InvoiceId")
            .groupBy("WeekStart", "TrackId")
            .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Units"))
        )
        write_batch_partition(partial, out, batch_id)

    query = (
        read_stream(spark, lines_source, INVOICE_LINE.schema, max_files)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    schema = StructType(
        [
            StructField("WeekStart", INVOICE.schema["InvoiceDate"].dataType),
            StructField("TrackId", LongType()),
            StructField("Units", LongType()),
            StructField(BATCH, LongType()),
        ]
    )
    return (
        read_output(spark, out, schema)
        .groupBy("WeekStart", "TrackId")
        .agg(F.sum("Units").cast("bigint").alias("TotalTracksSold"))
    )


def quarter_revenue_watermark_stream(
    spark: SparkSession, source: str, lateness: str = "30 days", max_files: int | None = None
) -> DataFrame:
    """Quarterly revenue from invoices that arrive within the lateness allowance.

    The watermark follows the latest invoice date seen, ``lateness`` behind it.  A quarter
    stays open until the watermark passes its end, however late its invoices
    come; then its revenue is emitted once, and later invoices for it are
    dropped.  Returns the closed quarters.
    """
    folder = job_folder(spark, f"quarter_revenue_{lateness.replace(' ', '')}", source)
    out = f"{folder}/output"
    allowed = spark.range(1).select(F.expr(f"cast(interval {lateness} as interval day to second)").alias("i")).first()[0]
    # Grouping by a quarter's end tells Spark when its state is complete, once the
    # column is marked as carrying the event time.
    marked = {"spark.watermarkDelayMs": int(allowed.total_seconds() * 1000)}
    end = wall_clock_as_utc(F.add_months(F.trunc("InvoiceDate", "quarter"), 3).cast("timestamp_ntz"))
    quarters = (
        read_stream(spark, source, INVOICE.schema, max_files)
        .where(F.col("InvoiceDate").isNotNull())
        .withColumn("_t", wall_clock_as_utc(F.col("InvoiceDate")))
        .withWatermark("_t", lateness)
        .select(end.alias("_end", metadata=marked), year_quarter(F.col("InvoiceDate")).alias("YearQ"), "Total")
        .groupBy("_end", "YearQ")
        .agg(F.count(F.lit(1)).alias("Invoices"), money_total("Total").alias("Revenue"))
        .select("YearQ", "Invoices", "Revenue")
    )
    query = (
        quarters.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    schema = StructType([StructField("YearQ", StringType()), StructField("Invoices", LongType()), StructField("Revenue", DecimalType(28, 6))])
    return read_output(spark, out, schema).select("YearQ", "Invoices", as_money(F.col("Revenue")).alias("TotalRevenue"))


def run_stream_landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return landing_ingest_stream(spark, table_path(root, "landing_line"))


def run_stream_dedup_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return dedup_invoice_lines_stream(spark, table_path(root, "invoice_line"))


def run_stream_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_country_stream(spark, table_path(root, "invoice"))


def run_stream_track_sales_weekly(spark: SparkSession, root: str) -> DataFrame:
    return track_sales_weekly_stream(spark, table_path(root, "invoice_line"), Store(spark, root).invoice)


def run_stream_quarter_revenue_watermark(spark: SparkSession, root: str) -> DataFrame:
    return quarter_revenue_watermark_stream(spark, table_path(root, "invoice"))
