"""Streaming jobs: results equal the batch jobs, across batches and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans import incremental
from encore.schemas import INVOICE, INVOICE_LINE, LANDING_LINE, STAGING
from encore.sources import landing
from encore.sources.warehouse import Warehouse
from encore.streaming import jobs
from tests.conftest import data_dir, rows_match


def _split(spark, df, parts: int) -> str:
    """Write ``df`` as several files in a new folder, to stream them one by one."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df.repartition(parts).write.mode("overwrite").parquet(f"{folder}/data")
    return f"{folder}/data"


def test_landing_ingest_matches_batch_load(spark):
    wh = Warehouse(spark, "ingest_test", tempfile.mkdtemp())
    lines = spark.read.parquet(f"{data_dir()}/landing_line.parquet")
    src = _split(spark, lines, 4)
    first = {r["TableName"]: (r["Accepted"], r["Rejected"]) for r in jobs.landing_ingest_stream(spark, src, 1, wh).collect()}
    # A second start resumes from the checkpoint and loads nothing twice.
    again = {r["TableName"]: (r["Accepted"], r["Rejected"]) for r in jobs.landing_ingest_stream(spark, src, 1, wh).collect()}
    want = {r["TableName"]: (r["Accepted"], r["Rejected"]) for r in landing.load_counts(lines).collect()}
    assert first == want == again
    for table in STAGING:
        assert wh.table(table.name).schema == table.schema and wh.table(table.name).count() == want[table.name][0]
    assert wh.table("load_rejects").count() == sum(rejected for _, rejected in want.values())


def test_streams_and_appends_share_the_staging_tables(spark):
    """Made-up invoices: each job adds its rows to the same table, whatever ran before it."""
    wh = Warehouse(spark, "shared_test", tempfile.mkdtemp())
    source = f"{tempfile.mkdtemp()}/lines"

    def deliver(folder: str, ids: range) -> DataFrame:
        rows = [(f"{folder}/Invoice.csv", i - ids[0] + 1, f"{i},1,2024-01-01 00:00:00,,,,NO,,1.0") for i in ids]
        rows += [(f"{folder}/InvoiceLine.csv", i - ids[0] + 1, f"{i},{i},7,0.99,1") for i in ids]
        return spark.createDataFrame(rows, LANDING_LINE)

    deliver("d0", range(9, 15)).coalesce(1).write.mode("append").parquet(source)
    wh.replace("Invoice", spark.createDataFrame([(1,) + (None,) * 8], INVOICE.schema))
    jobs.landing_ingest_stream(spark, source, warehouse=wh)
    appended = deliver("d1", range(13, 20))
    for table in (INVOICE, INVOICE_LINE):
        incremental.append_new(spark.createDataFrame([], table.schema), appended, table, wh)
        incremental.append_new(spark.createDataFrame([], table.schema), appended, table, wh)
    deliver("d2", range(29, 35)).coalesce(1).write.mode("append").parquet(source)
    jobs.landing_ingest_stream(spark, source, warehouse=wh)
    jobs.landing_ingest_stream(spark, source, warehouse=wh)
    # The first line of each made-up file is its header.
    delivered = [*range(10, 20), *range(30, 35)]
    assert sorted(r[0] for r in wh.table("Invoice").select("InvoiceId").collect()) == [1, *delivered]
    assert sorted(r[0] for r in wh.table("InvoiceLine").select("InvoiceLineId").collect()) == delivered
    assert wh.table("Invoice").schema == INVOICE.schema and wh.table("InvoiceLine").schema == INVOICE_LINE.schema


def test_dedup_keeps_one_row_per_line(spark, monkeypatch):
    lines = spark.read.parquet(f"{data_dir()}/invoice_line.parquet")
    src = _split(spark, lines.unionByName(lines.limit(500)), 3)
    monkeypatch.setattr(jobs, "IDS_PER_RANGE", 10_000)
    out = jobs.dedup_invoice_lines_stream(spark, src, max_files=1)
    stored = spark.table("music_store.DeduplicatedInvoiceLine")
    assert stored.schema == INVOICE_LINE.schema and stored.count() == out.count()
    assert out.count() == out.select("InvoiceLineId").distinct().count() == lines.select("InvoiceLineId").distinct().count()
    out2 = jobs.dedup_invoice_lines_stream(spark, src, max_files=1)
    assert out2.count() == out.count()


def test_weekly_track_sales_counts_late_lines(spark):
    root = data_dir()
    lines = spark.read.parquet(f"{root}/invoice_line.parquet")
    invoice = spark.read.parquet(f"{root}/invoice.parquet")
    src = _split(spark, lines, 3)
    got = jobs.track_sales_weekly_stream(spark, src, invoice, max_files=1)
    from encore.functions import week_start

    want = (
        lines.where("TrackId IS NOT NULL")
        .join(invoice.where("InvoiceDate IS NOT NULL").select("InvoiceId", week_start(F.col("InvoiceDate")).alias("WeekStart")), "InvoiceId")
        .groupBy("WeekStart", "TrackId")
        .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("TotalTracksSold"))
    )
    ok, msg = rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, msg
    assert all(r["WeekStart"].weekday() == 0 for r in got.limit(50).collect())


def test_quarter_watermark_drops_late_invoices(spark):
    import datetime as dt

    def inv(i, day, total):
        return (i, 1, dt.datetime.fromisoformat(day), None, None, None, "NO", None, total)

    folder = tempfile.mkdtemp(prefix="stream-wm-")
    # Made-up arrival order: 3 comes five weeks late while its quarter is open, 5 after it closed.
    batches = [
        [inv(1, "2024-01-10 10:00:00", 1.0), inv(2, "2024-02-21 00:00:00", 2.0)],
        [inv(3, "2024-01-12 00:00:00", 10.0)],
        [inv(4, "2024-05-20 00:00:00", 4.0)],
        [inv(7, "2024-06-01 00:00:00", 5.0)],
        [inv(5, "2024-01-15 00:00:00", 100.0), inv(6, "2024-09-01 00:00:00", 8.0)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INVOICE.schema).coalesce(1).write.parquet(f"{folder}/data/part{i}")
    got = jobs.quarter_revenue_watermark_stream(spark, f"{folder}/data/*", "7 days", max_files=1).collect()
    assert sorted((r["YearQ"], r["Invoices"], r["TotalRevenue"]) for r in got) == [("2024-1", 3, 13.0), ("2024-2", 2, 9.0)]


def test_dedup_handles_one_line_with_most_copies(spark):
    # Made-up lines: one line re-sent 5000 times among a few distinct ones.
    rows = [(1, 10, 100, 0.99, 1)] * 5000 + [(i, 10, 100 + i, 0.99, 2) for i in range(2, 40)]
    df = spark.createDataFrame(rows, INVOICE_LINE.schema)
    src = _split(spark, df, 4)
    out = jobs.dedup_invoice_lines_stream(spark, src, max_files=2)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(set(rows))
