"""Streams that wait for events: the same results however the rows are divided, and after restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.sources.warehouse import Warehouse
from encore.streaming import lapses, refunds
from tests.conftest import data_dir, rows_match


def _in_parts(df, column: str, parts: int, folder: str, only: range | None = None) -> str:
    """Add the rows to a folder as files that follow each other by ``column``."""
    cut = df.select(F.ntile(parts).over(Window.orderBy(column)).alias("_part"), "*").persist()
    for part in only or range(1, parts + 1):
        cut.where(f"_part = {part}").drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_refunds_meet_their_invoices(spark, duck):
    wh = Warehouse(spark, "refund_test", tempfile.mkdtemp())
    root, folder = data_dir(), tempfile.mkdtemp()
    changes = spark.read.parquet(f"{root}/invoice_change.parquet").where("Operation = 'refund'")
    feed = spark.read.parquet(f"{root}/invoice_feed.parquet")
    want = duck.execute(refunds.REFUND_MATCHING_SQL).fetchall()
    for step in (range(1, 3), range(3, 6)):  # a stop in between
        _in_parts(changes, "ChangedAt", 5, f"{folder}/changes", step)
        _in_parts(feed, "ReceivedAt", 5, f"{folder}/feed", step)
        got = refunds.refund_matching_stream(spark, f"{folder}/changes", f"{folder}/feed", max_files=1, warehouse=wh)
    ok, message = rows_match([tuple(r) for r in got.collect()], want)
    assert ok, message
    # Most refunds are decided and stored; only the last weeks' are still waiting for an invoice.
    stored = wh.table("RefundMatch")
    assert 0.9 * len(want) < stored.count() <= len(want)
    assert stored.where("not Matched").count() > 0
    again = refunds.refund_matching_stream(spark, f"{folder}/changes", f"{folder}/feed", max_files=1, warehouse=wh)
    assert again.count() == len(want)


def test_lapses_in_any_order(spark, duck):
    wh = Warehouse(spark, "lapse_test", tempfile.mkdtemp())
    invoice = spark.read.parquet(f"{data_dir()}/invoice.parquet").withColumn("_order", F.xxhash64(F.floor(F.col("InvoiceId") / 500)))
    want = duck.execute(lapses.LAPSED_CUSTOMERS_SQL).fetchall()
    folder = f"{tempfile.mkdtemp()}/invoices"
    for step in (range(1, 3), range(3, 5)):
        _in_parts(invoice, "_order", 4, folder, step)
        got = lapses.lapsed_customers_stream(spark, folder, max_files=1, warehouse=wh)
    for result in (got, wh.table("LapsedCustomer"), lapses.lapsed_customers_stream(spark, folder, warehouse=wh)):
        ok, message = rows_match([tuple(r) for r in result.collect()], want)
        assert ok, message


def test_a_late_invoice_takes_a_signal_back(spark):
    """Made-up invoices of customer 1; customer 2 only moves the clock."""
    folder = f"{tempfile.mkdtemp()}/invoices"
    wh = Warehouse(spark, "late_test", tempfile.mkdtemp())

    def after(*rows: tuple[int, str]) -> list[tuple[int, str]]:
        data = spark.createDataFrame(list(rows), "CustomerId long, day string").select("CustomerId", F.to_timestamp_ntz("day", F.lit("yyyy-MM-dd")).alias("InvoiceDate"))
        data.coalesce(1).write.mode("append").parquet(folder)
        return sorted((r.CustomerId, str(r.LastPurchase.date())) for r in lapses.lapsed_customers_stream(spark, folder, 30, warehouse=wh).collect())

    assert after((1, "2024-01-01"), (2, "2024-01-31")) == []
    assert after((2, "2024-02-01")) == [(1, "2024-01-01")]
    assert after((2, "2024-06-01")) == [(1, "2024-01-01"), (2, "2024-02-01")]
    assert after((1, "2024-01-31")) == [(1, "2024-01-31"), (2, "2024-02-01")]
