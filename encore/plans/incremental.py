"""Incremental loads: merge delivered customers, append new invoices and lines.

A delivery is the set of landing files under one folder (``delivery-007/
Invoice.csv``).  Appends go to the staging and fact tables themselves.  Each id is
checked against all rows stored there, whichever delivery brought them, so running a
delivery again, alone or with others, never stores an invoice or line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.loads import quarantine_name, rejects_of
from encore.plans.star import fact_invoiceline
from encore.schemas import CUSTOMER, INVOICE, INVOICE_LINE, StagingTable
from encore.session import materialize
from encore.sources.landing import parse_landing, typed_rows
from encore.sources.tables import Store
from encore.sources.warehouse import Warehouse


def delivery_of(file_name: Column) -> Column:
    """Folder of a landing file, naming its delivery ('' for none)."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def _pick(batch: DataFrame, key: str, columns: list[str], latest: bool) -> DataFrame:
    """One batch row per key: the one at the greatest (or smallest) file position.

    Picked with an aggregate (max_by / min_by over the position), which
    combines on the map side, rather than a window that sorts each key's rows.
    """
    position = F.struct("FileName", "LineNumber")
    row = F.struct(*columns, delivery_of(F.col("FileName")).alias("Delivery"))
    pick = F.max_by(row, position) if latest else F.min_by(row, position)
    return batch.groupBy(F.col(key).alias("_key")).agg(pick.alias("_row")).select("_row.*")


def upsert_customers(customers: DataFrame, batch: DataFrame) -> DataFrame:
    """Customer rows after merging a batch of delivered customer rows.

    Rows of customers not in the batch stay as they are (repeats included);
    each CustomerId of the batch gets one row, from its latest delivered line.
    """
    cols = CUSTOMER.column_names
    latest = _pick(batch, "CustomerId", cols, latest=True).select(*cols)
    kept = customers.select(*cols).join(latest.select("CustomerId"), "CustomerId", "left_anti")
    return kept.unionByName(latest)


def new_rows(base_ids: DataFrame, batch: DataFrame, table: StagingTable) -> DataFrame:
    """Batch rows whose id is set and unknown, the earliest line per id.

    The known ids are first cut down to the ids of the batch with a semi
    join, whose small side (the batch) the planner can broadcast, so the
    large table is scanned but not shuffled; the anti join then runs
    between two small sets.
    """
    key = table.columns[0].name
    first = _pick(batch.where(F.col(key).isNotNull()), key, table.column_names, latest=False)
    known = base_ids.select(key).join(first.select(key), key, "left_semi")
    return first.join(known, key, "left_anti")


def quarantine(parsed: DataFrame, table: StagingTable, warehouse: Warehouse) -> None:
    """Set the parse's rejected lines aside, beside those of files it doesn't hold."""
    name, rejects = quarantine_name(table), rejects_of(parsed)
    if warehouse.exists(name):
        earlier = warehouse.table(name).join(parsed.select("FileName").distinct(), "FileName", "left_anti")
        rejects = rejects.unionByName(earlier)
    warehouse.replace(name, rejects)


def append_missing(rows: DataFrame, base: DataFrame, name: str, warehouse: Warehouse) -> None:
    """Append the rows whose id, the first column, the table lacks; start it from ``base``."""
    if not warehouse.exists(name):
        warehouse.replace(name, base)
    key = base.columns[0]
    stored = warehouse.table(name).select(key).join(rows.select(key), key, "left_semi")
    warehouse.append(name, materialize(rows.join(stored, key, "left_anti")).select(*warehouse.table(name).columns))


def append_new(base: DataFrame, lines: DataFrame, table: StagingTable, warehouse: Warehouse) -> DataFrame:
    """Append the batch's new rows to the staging table.

    ``base`` holds the table's rows before any delivery.  Returns the batch's rows that are
    new to it, the same on every run, of which a rerun stores none again.
    """
    parsed = materialize(parse_landing(lines, [table]))
    quarantine(parsed, table, warehouse)
    fresh = materialize(new_rows(base, typed_rows(parsed, table, with_position=True), table)).select(*table.column_names)
    append_missing(fresh, base.select(*table.column_names), table.name, warehouse)
    return fresh


def run_upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    wh = Warehouse(spark)
    parsed = materialize(parse_landing(s.landing_line, [CUSTOMER]))
    quarantine(parsed, CUSTOMER, wh)
    return wh.replace(CUSTOMER.name, upsert_customers(s.customer, typed_rows(parsed, CUSTOMER, with_position=True)))


def run_append_new_invoices(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return append_new(s.invoice, s.landing_line, INVOICE, Warehouse(spark))


def run_append_new_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    wh = Warehouse(spark)
    fact = fact_invoiceline(append_new(s.invoice_line, s.landing_line, INVOICE_LINE, wh))
    append_missing(fact, fact_invoiceline(s.invoice_line), "fact_invoiceline", wh)
    return fact
