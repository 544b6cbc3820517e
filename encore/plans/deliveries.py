"""Jobs over dated deliveries of CSV files: refresh, customer history, customer identity.

The first folder of a delivered file's name is its delivery date
(``2025-01-06/000/Invoice.csv``), so files sort by name in the order they came.
All deliveries are applied in one pass, without a loop over dates, and each job derives
its tables from its inputs alone: a run that is repeated or resumed gives the same tables.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.graph import connected_components
from encore.plans.incremental import new_rows, quarantine, upsert_customers
from encore.plans.loads import build_star
from encore.schemas import CUSTOMER, INVOICE, INVOICE_LINE, STAGING, TRACK, StagingTable
from encore.session import materialize
from encore.sources.landing import accepted_rows, file_table_name, parse_landing, typed_rows
from encore.sources.tables import Store
from encore.sources.warehouse import Warehouse

#: Tables that deliveries bring up to date.
DELIVERED = (CUSTOMER, TRACK, INVOICE, INVOICE_LINE)

#: A change in one of these starts a new version of a customer.
VERSIONED = ("FirstName", "LastName", "Address", "City", "Country", "PostalCode")


def delivery_date(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^([^/]*)/", 1).try_cast("date")


def customer_history(delivered: DataFrame) -> DataFrame:
    """Versions of each customer's name and address, with the dates they were valid.

    ``delivered`` holds accepted customer rows with their FileName and LineNumber; the last
    row of a delivery counts.  Picking it is an aggregate that combines on the map side, so
    the window sorts at most one row per customer and delivery.
    """
    latest = F.max_by(F.struct(*VERSIONED), F.struct("FileName", "LineNumber"))
    states = (
        delivered.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId", delivery_date(F.col("FileName")).alias("ValidFrom"))
        .agg(latest.alias("_state"))
    )
    timeline = Window.partitionBy("CustomerId").orderBy("ValidFrom")
    versions = states.withColumn("_before", F.lag("_state").over(timeline)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return versions.withColumn("ValidTo", F.lead("ValidFrom").over(timeline)).select(
        "CustomerId", "_state.*", "ValidFrom", "ValidTo", F.col("ValidTo").isNull().alias("IsCurrent")
    )


def customer_identity(customers: DataFrame) -> DataFrame:
    """The person behind each customer id: ids that share an e-mail address or phone number.

    Each id is linked to the smallest id with the same contact, never to all others, so a
    contact shared by many ids costs one link each.  Persons are the connected components.
    """
    email = F.lower(F.trim("Email"))
    phone = F.regexp_replace("Phone", "[^0-9]", "")
    contacts = materialize(
        customers.where(F.col("CustomerId").isNotNull())
        .select("CustomerId", F.posexplode(F.array(email, phone)).alias("kind", "value"))
        .distinct()
    )
    usable = contacts.where("value != ''")
    smallest = usable.groupBy("kind", "value").agg(F.min("CustomerId").alias("B"))
    links = usable.join(smallest, ["kind", "value"]).select(F.col("CustomerId").alias("A"), "B")
    persons = materialize(connected_components(contacts, links, "CustomerId").withColumnRenamed("ComponentId", "PersonId"))
    sizes = persons.groupBy("PersonId").agg(F.count(F.lit(1)).alias("Ids"))
    return persons.join(sizes, "PersonId").select("CustomerId", "PersonId", "Ids")


def _arrived(rows: DataFrame, table: StagingTable) -> DataFrame:
    """Distinct delivered ids per delivery."""
    key = F.col(table.columns[0].name)
    return rows.where(key.isNotNull()).select(key, delivery_date(F.col("FileName")).alias("DeliveryDate")).distinct()


def _stored(base: DataFrame, arrived: DataFrame, table: StagingTable) -> DataFrame:
    """The delivered ids that the table held before."""
    key = table.columns[0].name
    return base.select(key).join(arrived, key, "left_semi").distinct()


def _new_and_known(stored: DataFrame, arrived: DataFrame, table: StagingTable) -> DataFrame:
    """Number of delivered ids per delivery: those it brought first and known ones."""
    key = table.columns[0].name
    first = arrived.groupBy(key).agg(F.min("DeliveryDate").alias("_first"))
    new = (F.col("DeliveryDate") == F.col("_first")) & F.col("_stored").isNull()
    return (
        arrived.join(first, key).join(stored.withColumn("_stored", F.lit(True)), key, "left")
        .groupBy("DeliveryDate", F.lit(table.name).alias("TableName"))
        .agg(F.count_if(new).alias("NewIds"), F.count_if(~new).alias("KnownIds"))
    )


def incremental_refresh(tables: dict[str, DataFrame], lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply all deliveries to staging, rebuild the star, and tell what each one brought.

    ``tables`` holds the staging tables as they were before the deliveries, by stored name.
    New tracks, invoices and invoice lines are added once; delivered customers replace
    their stored rows.  Rejected lines go to each table's quarantine.
    """
    parsed = materialize(parse_landing(lines, list(DELIVERED)))
    rows = {t: typed_rows(parsed, t, with_position=True) for t in DELIVERED}
    arrived = {t.stored: _arrived(rows[t], t) for t in DELIVERED}
    # The stored tables are large and searched for the delivered ids once, for the update and for the log.
    known = warehouse.run_together({t.stored: lambda t=t: materialize(_stored(tables[t.stored], arrived[t.stored], t)) for t in DELIVERED})

    def updated(table: StagingTable) -> DataFrame:
        quarantine(parsed.where(F.col("TableName") == table.name), table, warehouse)
        base = tables[table.stored].select(*table.column_names)
        if table is CUSTOMER:
            return warehouse.replace(table.name, upsert_customers(base, rows[table].where("CustomerId is not null")))
        return warehouse.replace(table.name, base.unionByName(new_rows(known[table.stored], rows[table], table).select(*table.column_names)))

    stored = warehouse.run_together({t.stored: partial(updated, t) for t in DELIVERED})
    build_star(tables | stored, warehouse)

    place = [delivery_date(F.col("FileName")).alias("DeliveryDate"), file_table_name(F.col("FileName")).alias("TableName")]
    files = lines.select(*place).where(F.col("TableName").isin([t.name for t in DELIVERED])).distinct()
    ids = reduce(DataFrame.unionByName, [_new_and_known(known[t.stored], arrived[t.stored], t) for t in DELIVERED])
    rejected = parsed.where("Reason is not null").groupBy(*place).agg(F.count(F.lit(1)).alias("Rejected"))
    keys = ["DeliveryDate", "TableName"]
    return files.join(ids, keys, "left").join(rejected, keys, "left").na.fill(0, ["NewIds", "KnownIds", "Rejected"])


def run_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the customer dimension with history and replace its table."""
    delivered = accepted_rows(Store(spark, root).delivery_line, CUSTOMER, with_position=True)
    return Warehouse(spark).replace("dim_customer_history", customer_history(delivered))


def run_customer_identity(spark: SparkSession, root: str) -> DataFrame:
    """Persons among the stored and delivered customers."""
    store = Store(spark, root)
    columns = ["CustomerId", "Email", "Phone"]
    delivered = accepted_rows(store.delivery_line, CUSTOMER).select(*columns)
    return customer_identity(store.customer.select(*columns).unionByName(delivered))


def run_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring staging and the star up to date with the deliveries."""
    store = Store(spark, root)
    tables = {t.stored: store.table(t.stored) for t in STAGING}
    return incremental_refresh(tables, store.delivery_line, Warehouse(spark))
