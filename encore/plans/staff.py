"""Staff hierarchy: reporting chains and revenue rolled up the management tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import as_money
from encore.operators.hierarchy import CYCLE, TOP, walk_up
from encore.plans.sales import revenue_by_support_rep
from encore.sources.tables import Store


def employee_reporting_chain(employee: DataFrame) -> DataFrame:
    """Depth, top manager and chain of command ('1>2>5') of every employee.

    Employees whose walk up the hierarchy revisits an id get NULLs.
    """
    walks = walk_up(employee, "EmployeeId", "ReportsTo")
    top = F.col("Outcome") == TOP
    return walks.select(
        F.col("Node").alias("EmployeeId"),
        F.when(top, F.size("Chain") - 1).cast("int").alias("Depth"),
        F.when(top, F.element_at("Chain", -1)).alias("TopId"),
        F.when(top, F.array_join(F.reverse(F.col("Chain").cast("array<string>")), ">")).alias("Path"),
    )


def sales_by_manager_tree(employee: DataFrame, customer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Direct revenue of each employee and of everyone below them.

    Each employee's walk up the hierarchy lists everyone above it, so its
    direct revenue is credited once to each id on its chain (itself
    included).  Members of a reporting cycle get a NULL tree revenue.
    """
    walks = walk_up(employee, "EmployeeId", "ReportsTo")
    direct = revenue_by_support_rep(invoice, customer, employee).select(
        F.col("SupportRepId").alias("Node"), F.col("TotalRevenue").cast("decimal(28,6)").alias("_direct")
    )
    staff = walks.join(direct, "Node", "left").select(
        "Node", "Chain", "Outcome", "Revisit", F.coalesce("_direct", F.lit(0).cast("decimal(28,6)")).alias("_direct")
    )
    credits = (
        staff.select(F.explode("Chain").alias("Node"), "_direct")
        .groupBy("Node")
        .agg(F.sum("_direct").alias("_tree"))
    )
    in_cycle = (F.col("Outcome") == CYCLE) & (F.col("Revisit") == F.col("Node"))
    return staff.join(credits, "Node").select(
        F.col("Node").alias("EmployeeId"),
        as_money("_direct").alias("DirectRevenue"),
        F.when(~in_cycle, as_money("_tree")).alias("TreeRevenue"),
    )


def run_employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    return employee_reporting_chain(Store(spark, root).employee)


def run_sales_by_manager_tree(spark: SparkSession, root: str) -> DataFrame:
    s = Store(spark, root)
    return sales_by_manager_tree(s.employee, s.customer, s.invoice)
