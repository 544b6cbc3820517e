"""Revenue reports kept current from a log of invoice changes.

The reports are sums over all invoices.  Instead of adding everything up again after each
batch of changes, a batch's effect is worked out from the invoices it touches: what each of
them counted for before is taken back, and what it counts for now is added.

Three things are stored under the job's folder.  ``invoices`` holds every version of an invoice
that a batch ended with, partitioned by id range, so that earlier versions are looked up in
the ranges that a batch touches and old invoices are read once, at the start.  ``totals`` holds
each report line's running count and sum after each batch.  A batch is applied when
its totals are stored; until then a rerun writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import as_money, money_sum, week_start, year_quarter
from encore.functions.money import MONEY_DECIMAL
from encore.operators.ordering import sorted_report
from encore.operators.segments import level_runs
from encore.session import materialize
from encore.sources.tables import Store, table_path
from encore.sources.warehouse import Warehouse
from encore.streaming.common import job_folder, read_output

#: Stands for the state before any batch.
START = dt.date(1900, 1, 1)
IDS_PER_RANGE = 1 << 22

VERSION = "InvoiceId long, Stands boolean, InvoiceDate timestamp_ntz, BillingCountry string, Total double"
TOTALS = "Report string, Label string, Invoices long, Amounts long, Revenue decimal(38,6)"

REPORTS = {"revenue_by_country": "Country", "revenue_by_quarter": "YearQ"}


def _effect(version: str, sign: int) -> Column:
    """What a version of an invoice adds to each report, or takes back."""
    total = F.col(f"{version}.Total").cast(MONEY_DECIMAL)
    amounts = [F.lit(sign).alias("Invoices"), F.when(total.isNotNull(), sign).otherwise(0).alias("Amounts"), (total * sign).alias("Revenue")]
    labels = {"revenue_by_country": F.col(f"{version}.BillingCountry"), "revenue_by_quarter": year_quarter(F.col(f"{version}.InvoiceDate"))}
    lines = F.array(*[F.struct(F.lit(r).alias("Report"), label.alias("Label"), *amounts) for r, label in labels.items()])
    return F.when(F.col(f"{version}.Stands"), lines).otherwise(F.array())


def _add_up(lines: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("Invoices", "long"), ("Amounts", "long"), ("Revenue", "decimal(38,6)"))]
    return lines.groupBy(*keys, "Report", "Label").agg(*sums)


def _write(df: DataFrame, path: str, *partitions: str) -> None:
    """Write partitions, replacing those of an earlier attempt."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def report_of(totals: DataFrame, report: str) -> DataFrame:
    """A report as the dashboard shows it, from its running totals."""
    label = REPORTS[report]
    revenue = F.when(F.col("Amounts") > 0, as_money("Revenue")).alias("TotalRevenue")
    lines = totals.where((F.col("Report") == report) & (F.col("Invoices") > 0)).select(F.col("Label").alias(label), revenue)
    return sorted_report(lines, "TotalRevenue", label) if label == "Country" else lines.orderBy(F.asc_nulls_last(label))


def maintain_revenue(invoice: DataFrame, changes: DataFrame, folder: str, warehouse: Warehouse) -> DataFrame:
    """Apply the log's new batches and keep both reports as tables, current after each.

    A batch is one calendar date of changes; its rows must be complete when it is applied, and
    batches must come in order.  The last change of an invoice in a batch decides: it sets the
    invoice's date, country and total, or removes it.  Copies of a change count once, refunds not
    at all.  ``folder`` keeps the state: with it, a batch is applied once, however often this
    runs.  Returns both reports after every batch.
    """
    spark = invoice.sparkSession
    versions_schema = f"{VERSION}, IdRange long, BatchDate date"
    totals_schema = f"{TOTALS}, BatchDate date"
    id_range = F.floor(F.col("InvoiceId") / IDS_PER_RANGE).alias("IdRange")
    versions = lambda: read_output(spark, f"{folder}/invoices", versions_schema)
    totals = lambda: read_output(spark, f"{folder}/totals", totals_schema)

    applied = [r[0] for r in totals().select("BatchDate").distinct().collect()]
    if not applied:
        stored = invoice.select("InvoiceId", F.lit(True).alias("Stands"), "InvoiceDate", "BillingCountry", "Total", id_range, F.lit(START).alias("BatchDate"))
        _write(stored, f"{folder}/invoices", "IdRange", "BatchDate")
        first = versions().where(F.col("BatchDate") == START).select(F.struct("*").alias("v"))
        _write(_add_up(first.select(F.inline(_effect("v", 1)))).withColumn("BatchDate", F.lit(START)), f"{folder}/totals", "BatchDate")
        applied = [START]

    change = F.struct(
        "ChangedAt", "ChangeId", (~F.col("Operation").eqNullSafe("delete")).alias("Stands"), "InvoiceDate", "BillingCountry", "Total"
    )
    batches = materialize(
        changes.where(~F.col("Operation").eqNullSafe("refund"))
        .withColumn("BatchDate", F.to_date("ChangedAt"))
        .where(F.col("BatchDate") > max(applied))
        .groupBy("InvoiceId", id_range, "BatchDate").agg(F.max_by(change, F.struct("ChangedAt", "ChangeId")).alias("c"))
        .select("InvoiceId", "c.Stands", "c.InvoiceDate", "c.BillingCountry", "c.Total", "IdRange", "BatchDate")
    )
    dates = sorted(r[0] for r in batches.select("BatchDate").distinct().collect())
    if dates:
        ranges = [r[0] for r in batches.select("IdRange").distinct().collect()]
        earlier = versions().where(F.col("IdRange").isin(ranges) & F.col("BatchDate").isin(applied))
        earlier = earlier.join(batches.select("InvoiceId").distinct(), "InvoiceId", "left_semi")
        latest = earlier.groupBy("InvoiceId").agg(F.max_by(F.struct("*"), "BatchDate").alias("v")).select("v.*")
        timeline = Window.partitionBy("InvoiceId").orderBy("BatchDate")
        moves = (
            latest.unionByName(batches).select("InvoiceId", "BatchDate", F.struct("*").alias("now"))
            .withColumn("before", F.lag("now").over(timeline)).where(F.col("BatchDate") > max(applied))
        )
        gains = moves.select("BatchDate", F.inline(_effect("now", 1)))
        losses = moves.where("before is not null").select("BatchDate", F.inline(_effect("before", -1)))
        effects = materialize(_add_up(gains.unionByName(losses), "BatchDate"))
        _write(batches, f"{folder}/invoices", "IdRange", "BatchDate")
        running = totals().where(F.col("BatchDate") == max(applied)).drop("BatchDate")
        for date in dates:
            after = _add_up(running.unionByName(effects.where(F.col("BatchDate") == date).drop("BatchDate")))
            _write(after.coalesce(1).withColumn("BatchDate", F.lit(date)), f"{folder}/totals", "BatchDate")
            running = totals().where(F.col("BatchDate") == date).drop("BatchDate")
            warehouse.run_together({name: partial(warehouse.replace, name, report_of(running, name)) for name in REPORTS})
    revenue = F.when(F.col("Amounts") > 0, as_money("Revenue")).alias("TotalRevenue")
    return totals().where((F.col("BatchDate") > START) & (F.col("Invoices") > 0)).select("BatchDate", "Report", "Label", revenue)


def standing_invoices(invoice: DataFrame, changes: DataFrame) -> DataFrame:
    """InvoiceDate, BillingCountry and Total of the invoices as they stand after all changes."""
    change = F.struct("Operation", "InvoiceDate", "BillingCountry", "Total")
    last = changes.where(~F.col("Operation").eqNullSafe("refund")).groupBy("InvoiceId").agg(F.max_by(change, F.struct("ChangedAt", "ChangeId")).alias("c"))
    changed = last.where(~F.col("c.Operation").eqNullSafe("delete")).select("c.InvoiceDate", "c.BillingCountry", "c.Total")
    return invoice.join(last, "InvoiceId", "left_anti").select("InvoiceDate", "BillingCountry", "Total").unionByName(changed)


def _levels(shortest: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("week")
        week = table["week"].to_numpy().astype("datetime64[D]")
        place = (week - week[0]).astype(int) // 7
        values = np.zeros(place[-1] + 1)
        values[place] = table["revenue"].to_numpy()
        start, end = np.array(level_runs(values, shortest)).T
        return pa.table({
            "Country": [table["Country"][0].as_py()] * len(start),
            "FromWeek": week[0] + 7 * start, "ToWeek": week[0] + 7 * (end - 1),
            "MeanRevenue": np.add.reduceat(values, start) / (end - start),
        })

    return run


def revenue_change_points(invoices: DataFrame, shortest: int = 8) -> DataFrame:
    """The levels between which each country's weekly revenue moved, with their first and last weeks.

    Revenue is summed per week first, so a task gets one row per week of a country.
    """
    week = F.to_date(week_start(F.col("InvoiceDate"))).alias("week")
    weekly = (
        invoices.where("BillingCountry is not null and InvoiceDate is not null")
        .groupBy(F.col("BillingCountry").alias("Country"), week).agg(F.coalesce(money_sum("Total"), F.lit(0.0)).alias("revenue"))
    )
    return weekly.groupBy("Country").applyInArrow(_levels(shortest), "Country string, FromWeek date, ToWeek date, MeanRevenue double")


def run_revenue_change_points(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return revenue_change_points(standing_invoices(s.invoice, s.table("invoice_change")))


MAINTAINED_REVENUE_SQL = """
WITH changes AS (
  SELECT DISTINCT ChangeId, InvoiceId, ChangedAt, Operation, InvoiceDate, BillingCountry, Total, CAST(ChangedAt AS DATE) AS ChangeDate
  FROM invoice_change WHERE Operation IS DISTINCT FROM 'refund'
), batches AS (SELECT DISTINCT ChangeDate AS BatchDate FROM changes
), latest AS (
  SELECT BatchDate, changes.* FROM batches JOIN changes ON ChangeDate <= BatchDate
  QUALIFY row_number() OVER (PARTITION BY BatchDate, InvoiceId ORDER BY ChangedAt DESC, ChangeId DESC) = 1
), standing AS (
  SELECT BatchDate, InvoiceDate, BillingCountry, Total FROM latest WHERE Operation IS DISTINCT FROM 'delete'
  UNION ALL
  SELECT BatchDate, i.InvoiceDate, i.BillingCountry, i.Total FROM batches JOIN invoice i ON TRUE
  WHERE (BatchDate, i.InvoiceId) NOT IN (SELECT (BatchDate, InvoiceId) FROM latest)
)
SELECT BatchDate, 'revenue_by_country' AS Report, BillingCountry AS Label, SUM(Total) AS TotalRevenue FROM standing GROUP BY ALL
UNION ALL
SELECT BatchDate, 'revenue_by_quarter', CAST(year(InvoiceDate) AS VARCHAR) || '-' || CAST(quarter(InvoiceDate) AS VARCHAR), SUM(Total)
FROM standing GROUP BY ALL
"""


def run_maintained_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    folder = job_folder(spark, "maintained_revenue", table_path(root, "invoice_change"))
    return maintain_revenue(s.invoice, s.table("invoice_change"), folder, Warehouse(spark))
