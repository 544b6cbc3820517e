"""How long customers stay, and the removal of those who left."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.schemas import CUSTOMER, INVOICE
from encore.session import materialize
from encore.sources.landing import parse_landing, typed_rows
from encore.sources.tables import Store
from encore.sources.warehouse import Warehouse

AS_OF = "2025-01-01"


def customer_survival(invoice: DataFrame, as_of: str = AS_OF, lapse_days: int = 180) -> DataFrame:
    """Share of customers still buying so many days after their first purchase.

    The product-limit estimate: whoever still buys counts as at risk up to their last purchase
    so far, and as nothing more.  The running figures go over one row per number of days.
    """
    bought = invoice.where("CustomerId is not null and InvoiceDate is not null")
    spans = bought.groupBy("CustomerId").agg(F.to_date(F.min("InvoiceDate")).alias("first"), F.to_date(F.max("InvoiceDate")).alias("last"))
    lost = F.datediff(F.lit(as_of).cast("date"), "last") > lapse_days
    days = spans.groupBy(F.datediff("last", "first").alias("Days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(lost).alias("Lost"))
    up = Window.orderBy("Days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy("Days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stay = 1 - F.col("Lost") / F.col("AtRisk")
    survival = F.when(F.min(stay).over(up) > 0, F.exp(F.sum(F.log(stay)).over(up))).otherwise(0.0)
    return days.withColumn("AtRisk", F.sum("n").over(down)).where("Lost > 0").select("Days", "AtRisk", "Lost", survival.alias("Survival"))


CUSTOMER_SURVIVAL_SQL = """
WITH spans AS (
  SELECT CAST(min(InvoiceDate) AS DATE) AS f, CAST(max(InvoiceDate) AS DATE) AS l FROM invoice
  WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY CustomerId
), days AS (SELECT l - f AS Days, count(*) AS n, count(*) FILTER (DATE '2025-01-01' - l > 180) AS Lost FROM spans GROUP BY ALL
), risk AS (SELECT Days, CAST(sum(n) OVER (ORDER BY Days DESC) AS BIGINT) AS AtRisk, Lost FROM days)
SELECT CAST(Days AS INT) AS Days, AtRisk, Lost, product(1 - Lost / AtRisk) OVER (ORDER BY Days) AS Survival FROM risk WHERE Lost > 0
"""


def _blank(df: DataFrame, columns: list[str], where: Column) -> DataFrame:
    return df.select(*[F.when(~where, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns if c != "_gone"])


def anonymise_inactive(tables: dict[str, DataFrame], warehouse: Warehouse, as_of: str = AS_OF, years: int = 2) -> DataFrame:
    """Remove the personal data of customers whose last purchase is over ``years`` years old.

    ``tables`` holds store_customer, invoice, landing_line and delivery_line.  Names and addresses
    of such customers become NULL, and the raw lines that brought them go.  Sales stay.  The cleaned
    tables are stored as ``anonymised_<table>``; cleaning them again changes nothing.
    Returns the number of rows concerned and left per table.
    """
    raw = ("landing_line", "delivery_line")
    parsed = {name: materialize(parse_landing(tables[name], [CUSTOMER, INVOICE])) for name in raw}
    purchases = tables["invoice"].select("CustomerId", "InvoiceDate")
    for name in raw:
        purchases = purchases.unionByName(typed_rows(parsed[name], INVOICE).select("CustomerId", "InvoiceDate"))
    latest = purchases.where("CustomerId is not null").groupBy("CustomerId").agg(F.max("InvoiceDate").alias("last"))
    gone = materialize(latest.where(F.col("last") < F.add_months(F.lit(as_of).cast("date"), -12 * years).cast("timestamp_ntz")).select("CustomerId"))
    marked = gone.withColumn("_gone", F.lit(True))
    personal = {
        "store_customer": [c for c in CUSTOMER.column_names if c not in ("CustomerId", "Country", "SupportRepId")],
        "invoice": ["BillingAddress", "BillingCity", "BillingState", "BillingPostalCode"],
    }

    def clean(name: str) -> tuple[str, int, int]:
        if name in personal:
            joined = tables[name].join(marked, "CustomerId", "left").select(*tables[name].columns, "_gone")
            left = _blank(joined, personal[name], F.coalesce("_gone", F.lit(False)))
            affected = tables[name].join(gone, "CustomerId", "left_semi").count()
        else:
            position = ["FileName", "LineNumber", "Line"]
            owner = [typed_rows(parsed[name], t, with_position=True).select(*position[:2], "CustomerId") for t in (CUSTOMER, INVOICE)]
            theirs = owner[0].unionByName(owner[1]).join(gone, "CustomerId", "left_semi").drop("CustomerId")
            lines = parsed[name].where("Reason is null").join(theirs, position[:2], "left_semi").select(*position).distinct()
            left = tables[name].join(lines, position, "left_anti").select(*tables[name].columns)
            affected = tables[name].join(lines, position, "left_semi").count()
        return name, affected, warehouse.replace(f"anonymised_{name}", left).count()

    rows = warehouse.run_together({name: partial(clean, name) for name in tables})
    return warehouse.spark.createDataFrame(list(rows.values()), "TableName string, Affected bigint, Remaining bigint")


def run_customer_survival(spark: SparkSession, root: str) -> DataFrame:
    return customer_survival(Store(spark, root).invoice)


def run_anonymise_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return anonymise_inactive({t: s.table(t) for t in ("store_customer", "invoice", "landing_line", "delivery_line")}, Warehouse(spark))
