"""Warehouse jobs: load staging from the landing lines, build the star,
publish the dashboard, and the full refresh that chains them.

Order of a full refresh: reset the eleven staging tables, load every
landing file into its table (rejects go to quarantine with a reason),
replace the five star tables, and only then drop staging.  Staging is
reset first, so a rerun after a stop at any point gives the same tables.

The loads need no shuffle: each staging table is one filtered, converted
scan of the landing lines written straight to Parquet.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import dashboard, star
from encore.schemas import BY_NAME, DASHBOARD_REPORTS, STAGING, STAR_TABLES, StagingTable
from encore.sources.files import read_lines
from encore.sources.landing import parse_landing, rejected_lines, typed_rows
from encore.session import materialize
from encore.sources.tables import Store
from encore.sources.warehouse import Warehouse

REJECTS_TABLE = "load_rejects"


def quarantine_name(table: StagingTable) -> str:
    return f"{table.name}_rejects"


def _counted(spark, label: str, count_col: str, counts: list[tuple[str, int]]) -> DataFrame:
    """A small frame of per-table counts taken right after the writes.

    The counts are read before anything else can change the tables (a full
    refresh drops staging right after), so the returned frame does not
    depend on the tables staying as they are.
    """
    return spark.createDataFrame(counts, f"{label} string, {count_col} bigint")


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected lines of a parse, with their place and reason."""
    return parsed.where(F.col("Reason").isNotNull()).select("FileName", "LineNumber", "Line", "Reason")


def load_table(lines: DataFrame, table: StagingTable, warehouse: Warehouse) -> DataFrame:
    """Reset one staging table and load its landing files into it.

    The table's lines are parsed once and the parse is kept in the checkpoint
    folder; accepted rows replace the table's old ones and rejected lines its
    quarantine.  Returns the accepted rows as stored.
    """
    parsed = materialize(parse_landing(lines, [table]))
    warehouse.replace(quarantine_name(table), rejects_of(parsed))
    return warehouse.replace(table.name, typed_rows(parsed, table))


def load_staging(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reset and load all eleven staging tables; accepted and rejected per table."""
    return load_frames(lines, warehouse)[1]


def _store(parsed: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace all staging tables and the quarantine; the stored rows by table."""
    writes = {t.stored: partial(warehouse.replace, t.name, typed_rows(parsed, t)) for t in STAGING}
    writes[REJECTS_TABLE] = partial(warehouse.replace, REJECTS_TABLE, rejects_of(parsed))
    return warehouse.run_together(writes)


def load_folder(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the CSV files below a folder into the staging tables, with a log of every line.

    A file feeds the staging table it is named after; other files are left alone.  Returns
    FileName, LineNumber, Reason (NULL for an accepted line) and the accepted line's Fields.
    """
    parsed = materialize(parse_landing(read_lines(spark, folder)))
    _store(parsed, warehouse)
    values = F.array(*[c for c in parsed.columns if c.startswith("_v")])
    width = F.create_map(*[F.lit(x) for t in STAGING for x in (t.name, len(t.columns))])[F.col("TableName")]
    return parsed.select("FileName", "LineNumber", "Reason", F.when(F.col("Reason").isNull(), F.slice(values, F.lit(1), width)).alias("Fields"))


def load_frames(lines: DataFrame, warehouse: Warehouse) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load all staging tables: the stored rows by table, and the counts per table.

    The landing lines are parsed once and the parse kept in the checkpoint
    folder; the eleven table writes, the quarantine and the counts all read
    that copy instead of splitting every line again.
    """
    parsed = materialize(parse_landing(lines))
    stored = _store(parsed, warehouse)
    counts = parsed.groupBy("TableName").agg(
        F.count_if(F.col("Reason").isNull()).alias("_a"), F.count_if(F.col("Reason").isNotNull()).alias("_r")
    )
    names = lines.sparkSession.createDataFrame([(t.name,) for t in STAGING], "TableName string")
    return stored, names.join(counts, "TableName", "left").select(
        "TableName",
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("Accepted"),
        F.coalesce("_r", F.lit(0)).cast("bigint").alias("Rejected"),
    )


def build_star(tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replace the five star tables from staging; TableName and RowCount."""
    builders = {
        "dim_employee": lambda: star.dim_employee(tables["employee"]),
        "dim_customer": lambda: star.dim_customer(tables["store_customer"]),
        "dim_track": lambda: star.dim_track(
            tables["track"], tables["album"], tables["artist"], tables["media_type"], tables["genre"]
        ),
        "dim_date": lambda: star.dim_date(tables["invoice"]),
        "fact_invoiceline": lambda: star.fact_invoiceline(tables["invoice_line"]),
    }
    written = warehouse.run_together({name: (lambda n=name: warehouse.replace(n, builders[n]()).count()) for name in STAR_TABLES})
    return _counted(warehouse.spark, "TableName", "RowCount", [(n, written[n]) for n in STAR_TABLES])


def publish(tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write the five dashboard reports as tables; ReportName and RowCount."""
    reports = {
        "revenue_by_country": lambda: dashboard.revenue_by_country(tables["invoice"]),
        "tracks_sold_by_genre": lambda: dashboard.tracks_sold_by_genre(
            tables["invoice_line"], tables["track"], tables["genre"]
        ),
        "customers_by_support_rep": lambda: dashboard.customers_by_support_rep(
            tables["employee"], tables["store_customer"]
        ),
        "top_albums": lambda: dashboard.top_albums(
            tables["invoice_line"], tables["track"], tables["album"], tables["artist"]
        ),
        "revenue_by_quarter": lambda: dashboard.revenue_by_quarter(tables["invoice"]),
    }
    written = warehouse.run_together(
        {name: (lambda n=name: warehouse.replace(n, reports[n]()).count()) for name in DASHBOARD_REPORTS}
    )
    return _counted(warehouse.spark, "ReportName", "RowCount", [(n, written[n]) for n in DASHBOARD_REPORTS])


def drop_staging(warehouse: Warehouse) -> None:
    for t in STAGING:
        warehouse.drop(t.name)


def refresh(lines: DataFrame, warehouse: Warehouse, keep_staging: bool = False) -> DataFrame:
    """Full rebuild from the landing lines: load, build the star, drop staging.

    The star is built from the rows that this run stored, whatever other jobs do to
    the staging tables meanwhile.
    """
    stored, _ = load_frames(lines, warehouse)
    counts = build_star(stored, warehouse)
    if not keep_staging:
        drop_staging(warehouse)
    return counts


# Runners over a folder of delivered tables.


def _delivered(store: Store) -> dict[str, DataFrame]:
    return {t.stored: store.table(t.stored) for t in STAGING}


def run_load_staging(spark: SparkSession, root: str) -> DataFrame:
    return load_staging(Store(spark, root).landing_line, Warehouse(spark))


def run_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    rejects = materialize(rejected_lines(Store(spark, root).landing_line))
    Warehouse(spark).replace(REJECTS_TABLE, rejects)
    return rejects


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh(Store(spark, root).landing_line, Warehouse(spark))


def run_build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return build_star(_delivered(Store(spark, root)), Warehouse(spark))


def run_publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return publish(_delivered(Store(spark, root)), Warehouse(spark))


def _load_one(name: str):
    table = BY_NAME[name]

    def run(spark: SparkSession, root: str) -> DataFrame:
        return load_table(Store(spark, root).landing_line, table, Warehouse(spark))

    run.__name__ = f"run_load_{table.stored}"
    run.__doc__ = f"Load the delivered {name}.csv files into the {name} staging table."
    return run


run_load_artist = _load_one("Artist")
run_load_album = _load_one("Album")
run_load_customer = _load_one("Customer")
run_load_employee = _load_one("Employee")
run_load_genre = _load_one("Genre")
run_load_invoice = _load_one("Invoice")
run_load_invoice_line = _load_one("InvoiceLine")
run_load_media_type = _load_one("MediaType")
run_load_playlist = _load_one("Playlist")
run_load_playlist_track = _load_one("PlaylistTrack")
run_load_track = _load_one("Track")


def _replace_star(name: str, build):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return Warehouse(spark).replace(name, build(spark, root))

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Build {name} from the delivered tables, replace the warehouse table, return the rows."
    return run


run_dim_employee = _replace_star("dim_employee", star.build_dim_employee)
run_dim_customer = _replace_star("dim_customer", star.build_dim_customer)
run_dim_track = _replace_star("dim_track", star.build_dim_track)
run_dim_date = _replace_star("dim_date", star.build_dim_date)
run_dim_date_with_time = _replace_star("dim_date_with_time", star.build_dim_date_with_time)
run_fact_invoiceline = _replace_star("fact_invoiceline", star.build_fact_invoiceline)
run_fact_sales_enriched = _replace_star("fact_sales", star.build_fact_sales_enriched)

