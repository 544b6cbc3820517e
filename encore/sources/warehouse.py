"""Tables of the warehouse: staging, star, reports and quarantine.

All tables live in one schema of the session catalog.  A table is a folder of Parquet
files that all have the table's columns; appended rows stand in folders of their own
inside it, whoever appends them, so a batch that is written again replaces itself and
nothing else.  Every replace writes a new folder below the schema's location, by default inside ``spark.sql.warehouse.dir`` (on a
cluster, shared storage), and only then points the catalog at it.  Jobs that replace
the same table side by side therefore never touch each other's files, a stopped job
leaves the old version in place, and a query may read the table that its result
replaces.  Folders of replaced versions stay, since running queries may still read
them; the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_SCHEMA = "music_store"

#: Held while a catalog entry moves to a new folder: the drop and the create belong together.
_SWITCH = Lock()


class Warehouse:
    def __init__(self, spark: SparkSession, schema: str = DEFAULT_SCHEMA, location: str | None = None):
        self.spark = spark
        self.schema = schema
        root = location or spark.conf.get("spark.sql.warehouse.dir")
        self.location = f"{root.rstrip('/')}/{schema}.db"
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")

    def qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table with the rows of ``df`` and return them as written.

        The returned frame reads this version's own folder, so it keeps its rows
        when a later job replaces the table again.
        """
        path = f"{self.location}/{name.lower()}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._written.setdefault(name.lower(), []).append(path)
        self.register(name, path, df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def register(self, name: str, path: str, schema: StructType) -> None:
        """Point the table at all Parquet files below a folder, with exactly these columns."""
        with _SWITCH:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.catalog.createTable(
                f"{self.schema}.{name}", path=path, source="parquet", schema=schema, recursiveFileLookup="true"
            )

    def folder(self, name: str) -> str:
        """Where the files of the table's present version stand."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return details.where("col_name = 'Location'").first()["data_type"].rstrip("/")

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Append the rows of ``df`` to the table, creating it if missing.

        A batch that carries a name is stored once: written again, say after a
        restart, it takes the place of its earlier rows.
        """
        if not self.exists(name):
            self.reset(name, df.schema)
        rows = df.select(*self.table(name).columns)
        rows.write.mode("overwrite" if batch else "errorifexists").parquet(f"{self.folder(name)}/{batch or uuid.uuid4().hex}")
        self.spark.catalog.refreshTable(self.qualified(name))

    def reset(self, name: str, schema: StructType) -> DataFrame:
        """Make the table exist, typed and empty."""
        return self.replace(name, self.spark.createDataFrame([], schema))

    def run_together(self, steps: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Run independent table writes as concurrent Spark jobs.

        Writes of different tables do not depend on each other; submitting
        them from a few threads lets the scheduler overlap them instead of
        running many short jobs one after another.  Returns each step's
        result by name; the first failure is raised.
        """
        with ThreadPoolExecutor(max_workers=min(8, max(1, len(steps)))) as pool:
            futures = {name: pool.submit(step) for name, step in steps.items()}
            return {name: future.result() for name, future in futures.items()}

    def drop(self, name: str) -> None:
        """Drop the table; the folders that this object wrote for it go too."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        jvm = self.spark.sparkContext._jvm
        for folder in self._written.pop(name.lower(), []):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
