"""Incremental loads: merge semantics and idempotent appends."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from encore.plans import incremental as inc
from encore.plans import loads
from encore.schemas import BY_NAME, CUSTOMER, INVOICE
from encore.sources.landing import accepted_rows
from encore.sources.warehouse import Warehouse
from tests.conftest import data_dir


def _lines(spark, files):
    rows = []
    for name, header, body in files:
        rows.append((name, 1, header))
        rows += [(name, i + 2, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "FileName string, LineNumber long, Line string")


INVOICE_HEADER = ",".join(INVOICE.column_names)


def test_invoices_are_stored_once_across_deliveries(spark):
    wh = Warehouse(spark, schema="inc_test", location=tempfile.mkdtemp())
    # Made-up invoices: 1 exists already, 2 is in both deliveries, 3 and 4 are new.
    base = spark.createDataFrame([(1, 10, None, None, None, None, "NO", None, 1.0)], INVOICE.schema)
    first = ("delivery-000/Invoice.csv", INVOICE_HEADER, ["2,99,2024-02-02 00:00:00,x,y,z,CZ,9,9.0", "4,9,,,,,,,", "worse"])
    second = ("delivery-001/Invoice.csv", INVOICE_HEADER, [
        "1,10,2024-01-01 00:00:00,a,b,c,NO,1,1.0",
        "2,11,2024-01-02 00:00:00,a,b,c,SK,1,2.0",
        "3,12,2024-01-03 00:00:00,a,b,c,SK,1,3.0",
        "bad,line",
    ])
    ids = lambda df: sorted(r["InvoiceId"] for r in df.collect())
    assert ids(inc.append_new(base, _lines(spark, [second]), INVOICE, wh)) == [2, 3]
    assert ids(wh.table("Invoice")) == [1, 2, 3]
    for _ in range(2):
        assert ids(inc.append_new(base, _lines(spark, [first, second]), INVOICE, wh)) == [2, 3, 4]
        assert ids(wh.table("Invoice")) == [1, 2, 3, 4]
        assert wh.table("Invoice_rejects").count() == 2
    # Loading the first delivery alone keeps what the second one had rejected.
    inc.append_new(base, _lines(spark, [first]), INVOICE, wh)
    assert sorted(r["Line"] for r in wh.table("Invoice_rejects").collect()) == ["bad,line", "worse"]


def test_upsert_keeps_latest_line(spark):
    cols = CUSTOMER.column_names
    header = ",".join(cols)
    base = spark.createDataFrame(
        [(1, "Ann", "Lee") + (None,) * 10, (1, "Ann", "Lee") + (None,) * 10, (2, "Bo", "Ng") + (None,) * 10],
        CUSTOMER.schema,
    )
    body = ["2,Bo,Old,,,,,,,,,,", "3,Cy,New,,,,,,,,,,", "2,Bo,Moved,,,,,,,,,,"]
    batch = accepted_rows(_lines(spark, [("d1/Customer.csv", header, body)]), CUSTOMER, with_position=True)
    got = sorted((r["CustomerId"], r["LastName"]) for r in inc.upsert_customers(base, batch).collect())
    assert got == [(1, "Lee"), (1, "Lee"), (2, "Moved"), (3, "New")]


def test_runners_on_tables(spark):
    root = data_dir()
    merged = inc.run_upsert_customers(spark, root)
    base = spark.read.parquet(f"{root}/store_customer.parquet")
    assert merged.count() >= base.select("CustomerId").distinct().count()
    appended = inc.run_append_new_invoices(spark, root)
    ids = appended.select("InvoiceId")
    assert ids.count() == ids.distinct().count()
    assert ids.join(spark.read.parquet(f"{root}/invoice.parquet"), "InvoiceId").count() == 0
    lines = inc.run_append_new_invoice_lines(spark, root)
    again = inc.run_append_new_invoice_lines(spark, root)
    assert lines.count() == again.count()
    assert lines.where(F.col("Total").isNull() & F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()).count() == 0


def test_warehouse_replaces_a_table_from_itself_and_drops_it(spark):
    location = tempfile.mkdtemp()
    wh = Warehouse(spark, schema="wh_test", location=location)
    first = wh.replace("numbers", spark.range(5).withColumnRenamed("id", "n"))
    wh.replace("numbers", wh.table("numbers").select((F.col("n") * 2).alias("n")))
    assert sorted(r["n"] for r in wh.table("numbers").collect()) == [0, 2, 4, 6, 8]
    assert sorted(r["n"] for r in first.collect()) == [0, 1, 2, 3, 4]
    wh.append("numbers", spark.createDataFrame([(9,)], "n long"))
    assert sorted(r["n"] for r in wh.table("numbers").collect()) == [0, 2, 4, 6, 8, 9]
    assert wh.reset("numbers", INVOICE.schema).schema == INVOICE.schema == wh.table("numbers").schema
    wh.drop("numbers")
    wh.drop("numbers")
    assert not wh.exists("numbers")
    assert os.listdir(f"{location}/wh_test.db/numbers") == []


def test_refresh_beside_a_load_of_the_same_table(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landing_line.parquet")
    wh = Warehouse(spark, schema="refresh_test", location=tempfile.mkdtemp())
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(loads.refresh, lines, wh), pool.submit(loads.load_table, lines, BY_NAME["Album"], Warehouse(spark, "refresh_test", wh.location))]
        counts = {r["TableName"]: r["RowCount"] for r in both[0].result().collect()}
        assert both[1].result().count() == inc.typed_rows(inc.parse_landing(lines), BY_NAME["Album"]).count()
    rows = inc.typed_rows(inc.parse_landing(lines), BY_NAME["InvoiceLine"]).count()
    assert counts["fact_invoiceline"] == rows == wh.table("fact_invoiceline").count()
    assert not wh.exists("Artist") and wh.exists("load_rejects")
    again = {r["TableName"]: r["RowCount"] for r in loads.refresh(lines, wh).collect()}
    assert again == counts


def test_staging_tables_hold_the_accepted_rows(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landing_line.parquet")
    wh = Warehouse(spark, schema="staging_test", location=tempfile.mkdtemp())
    counts = {r["TableName"]: r for r in loads.load_staging(lines, wh).collect()}
    for name, table in BY_NAME.items():
        assert wh.table(name).schema == table.schema and wh.table(name).count() == counts[name]["Accepted"]
    assert wh.table("load_rejects").count() == sum(r["Rejected"] for r in counts.values())
