"""Read the delivered staging tables from a folder of Parquet files.

Each table is one Parquet dataset named after the table, e.g.
``<root>/invoice_line.parquet``.  Reads are lazy: Spark prunes columns
and pushes filters into the scan, so a report that needs two of nine
columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import bound_tasks


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Store:
    """Lazy access to the store's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        bound_tasks(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @property
    def album(self) -> DataFrame:
        return self.table("album")

    @property
    def track(self) -> DataFrame:
        return self.table("track")

    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def media_type(self) -> DataFrame:
        return self.table("media_type")

    @property
    def playlist(self) -> DataFrame:
        return self.table("playlist")

    @property
    def playlist_track(self) -> DataFrame:
        return self.table("playlist_track")

    @property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @property
    def customer(self) -> DataFrame:
        return self.table("store_customer")

    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def invoice_line(self) -> DataFrame:
        return self.table("invoice_line")

    @property
    def landing_line(self) -> DataFrame:
        return self.table("landing_line")

    @property
    def delivery_line(self) -> DataFrame:
        return self.table("delivery_line")
