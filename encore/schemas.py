"""Typed schemas of the staging tables and the names they go by.

Every staging table is a flat bag of nullable columns.  Identifiers are
64-bit integers, money is a double and timestamps carry no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TS = TimestampNTZType()

# Longest text a staging column accepts, in characters.
TEXT_LIMIT = 200
SHORT_TEXT_LIMIT = 100


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    limit: int | None = None  # character limit for text columns


@dataclass(frozen=True)
class StagingTable:
    """A staging table: its landing file name, stored name and columns."""

    name: str  # as spelled in the landing area, e.g. "InvoiceLine"
    stored: str  # name of the delivered Parquet table, e.g. "invoice_line"
    columns: tuple[Column, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _text(name: str, limit: int = TEXT_LIMIT) -> Column:
    return Column(name, TEXT, limit)


def _long(name: str) -> Column:
    return Column(name, LONG)


ARTIST = StagingTable("Artist", "artist", (_long("ArtistId"), _text("Name")))
ALBUM = StagingTable("Album", "album", (_long("AlbumId"), _text("Title"), _long("ArtistId")))
CUSTOMER = StagingTable(
    "Customer",
    "store_customer",
    (
        _long("CustomerId"),
        _text("FirstName"),
        _text("LastName"),
        _text("Company"),
        _text("Address"),
        _text("City"),
        _text("State"),
        _text("Country"),
        _text("PostalCode"),
        _text("Phone"),
        _text("Fax"),
        _text("Email"),
        _long("SupportRepId"),
    ),
)
EMPLOYEE = StagingTable(
    "Employee",
    "employee",
    (
        _long("EmployeeId"),
        _text("LastName"),
        _text("FirstName"),
        _text("Title"),
        _long("ReportsTo"),
        Column("BirthDate", TS),
        Column("HireDate", TS),
        _text("Address"),
        _text("City"),
        _text("State"),
        _text("Country"),
        _text("PostalCode"),
        _text("Phone"),
        _text("Fax"),
        _text("Email"),
    ),
)
GENRE = StagingTable("Genre", "genre", (_long("GenreId"), _text("Name")))
INVOICE = StagingTable(
    "Invoice",
    "invoice",
    (
        _long("InvoiceId"),
        _long("CustomerId"),
        Column("InvoiceDate", TS),
        _text("BillingAddress"),
        _text("BillingCity"),
        _text("BillingState"),
        _text("BillingCountry"),
        _text("BillingPostalCode"),
        Column("Total", DOUBLE),
    ),
)
INVOICE_LINE = StagingTable(
    "InvoiceLine",
    "invoice_line",
    (
        _long("InvoiceLineId"),
        _long("InvoiceId"),
        _long("TrackId"),
        Column("UnitPrice", DOUBLE),
        _long("Quantity"),
    ),
)
MEDIA_TYPE = StagingTable(
    "MediaType", "media_type", (_long("MediaTypeId"), _text("Name", SHORT_TEXT_LIMIT))
)
PLAYLIST = StagingTable(
    "Playlist", "playlist", (_long("PlaylistId"), _text("Name", SHORT_TEXT_LIMIT))
)
PLAYLIST_TRACK = StagingTable(
    "PlaylistTrack", "playlist_track", (_long("PlaylistId"), _long("TrackId"))
)
TRACK = StagingTable(
    "Track",
    "track",
    (
        _long("TrackId"),
        _text("Name"),
        _long("AlbumId"),
        _long("MediaTypeId"),
        _long("GenreId"),
        _text("Composer"),
        _long("Milliseconds"),
        _long("Bytes"),
        Column("UnitPrice", DOUBLE),
    ),
)

# The eleven staging tables in load order.
STAGING: tuple[StagingTable, ...] = (
    ARTIST,
    ALBUM,
    CUSTOMER,
    EMPLOYEE,
    GENRE,
    INVOICE,
    INVOICE_LINE,
    MEDIA_TYPE,
    PLAYLIST,
    PLAYLIST_TRACK,
    TRACK,
)

BY_NAME = {t.name: t for t in STAGING}
BY_STORED = {t.stored: t for t in STAGING}

# Schema of a landing line: one line of a delivered CSV file.
LANDING_LINE = StructType(
    [
        StructField("FileName", TEXT, True),
        StructField("LineNumber", LONG, True),
        StructField("Line", TEXT, True),
    ]
)

STAR_TABLES = ("dim_employee", "dim_customer", "dim_track", "dim_date", "fact_invoiceline")
DASHBOARD_REPORTS = (
    "revenue_by_country",
    "tracks_sold_by_genre",
    "customers_by_support_rep",
    "top_albums",
    "revenue_by_quarter",
)
