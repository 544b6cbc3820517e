"""A small invented store whose answers were worked out by hand.

It holds namesakes under different ids, a missing artist, a NULL genre,
repeated and moved customers, two invoice times on one day, NULL totals and
quantities, and an orphan line.  Report rows are checked in order.
"""

from __future__ import annotations

import datetime as dt

import pytest

from encore.plans import star
from encore.schemas import ALBUM, ARTIST, CUSTOMER, EMPLOYEE, GENRE, INVOICE, INVOICE_LINE, MEDIA_TYPE, TRACK


def _rows(table, values: list[dict]):
    return [tuple(v.get(c) for c in table.column_names) for v in values]


@pytest.fixture(scope="module")
def store(spark):
    def ts(s):
        return dt.datetime.fromisoformat(s)

    data = {
        "artist": (ARTIST, [dict(ArtistId=1, Name="Ada"), dict(ArtistId=2, Name="Ada"), dict(ArtistId=3, Name="Bo"), dict(ArtistId=4, Name="Cy")]),
        "album": (ALBUM, [
            dict(AlbumId=1, Title="Live", ArtistId=1), dict(AlbumId=2, Title="Live", ArtistId=2),
            dict(AlbumId=3, Title="One", ArtistId=3), dict(AlbumId=4, Title="Stray", ArtistId=99),
        ]),
        "genre": (GENRE, [dict(GenreId=1, Name="Ska"), dict(GenreId=2, Name="Dub"), dict(GenreId=3, Name="Ska"), dict(GenreId=4, Name="Folk")]),
        "media_type": (MEDIA_TYPE, [dict(MediaTypeId=1, Name="Tape")]),
        "track": (TRACK, [
            dict(TrackId=1, AlbumId=1, MediaTypeId=1, GenreId=1), dict(TrackId=2, AlbumId=2, MediaTypeId=1, GenreId=3),
            dict(TrackId=3, AlbumId=3, MediaTypeId=1, GenreId=2), dict(TrackId=4, AlbumId=4, MediaTypeId=1, GenreId=2),
            dict(TrackId=5, AlbumId=3, MediaTypeId=1, GenreId=None),
        ]),
        "employee": (EMPLOYEE, [
            dict(EmployeeId=1, FirstName="Ann", LastName="Lee"), dict(EmployeeId=2, FirstName="Raj", LastName=None),
            dict(EmployeeId=3, FirstName="Kim", LastName="Oh"), dict(EmployeeId=3, FirstName="Kim", LastName="Oh"),
        ]),
        "store_customer": (CUSTOMER, [
            dict(CustomerId=1, City="A", SupportRepId=1), dict(CustomerId=1, City="B", SupportRepId=1),
            dict(CustomerId=2, City="A", SupportRepId=2), dict(CustomerId=3, City="A"), dict(CustomerId=3, City="A"),
        ]),
        "invoice": (INVOICE, [
            dict(InvoiceId=1, InvoiceDate=ts("2023-01-01 00:00:00"), BillingCountry="NO", Total=1.5),
            dict(InvoiceId=2, InvoiceDate=ts("2023-01-01 09:30:00"), BillingCountry="NO", Total=1.5),
            dict(InvoiceId=3, InvoiceDate=ts("2024-12-30 00:00:00"), BillingCountry=None, Total=10.0),
            dict(InvoiceId=4, InvoiceDate=ts("2024-12-30 00:00:00"), BillingCountry="SK", Total=None),
        ]),
        "invoice_line": (INVOICE_LINE, [
            dict(InvoiceLineId=1, InvoiceId=1, TrackId=1, UnitPrice=0.5, Quantity=2),
            dict(InvoiceLineId=2, InvoiceId=1, TrackId=2, UnitPrice=0.5, Quantity=1),
            dict(InvoiceLineId=3, InvoiceId=2, TrackId=3, UnitPrice=1.5, Quantity=1),
            dict(InvoiceLineId=4, InvoiceId=3, TrackId=4, UnitPrice=1.0, Quantity=2),
            dict(InvoiceLineId=5, InvoiceId=3, TrackId=5, UnitPrice=2.0, Quantity=4),
            dict(InvoiceLineId=6, InvoiceId=4, TrackId=99, UnitPrice=1.0, Quantity=None),
        ]),
    }
    return {name: spark.createDataFrame(_rows(t, rows), t.schema) for name, (t, rows) in data.items()}


def _col(df, name, order=None):
    rows = df.orderBy(*(order or [name])).collect() if order is not False else df.collect()
    return [r[name] for r in rows]


def test_dimensions(store):
    assert _col(star.dim_employee(store["employee"]), "EmployeeId") == [1, 2, 3]
    assert _col(star.dim_customer(store["store_customer"]), "CustomerId") == [1, 1, 2, 3]
    t = store
    assert _col(star.dim_track(t["track"], t["album"], t["artist"], t["media_type"], t["genre"]), "TrackId") == [1, 2, 3]
    assert _col(star.dim_date(t["invoice"]), "DayOfWeek", ["DateKey"]) == [0, 0, 1]


def test_fact_keeps_orphans_and_nulls(store):
    assert _col(star.fact_invoiceline(store["invoice_line"]), "Total", ["InvoiceLineId"]) == [1.0, 0.5, 1.5, 2.0, 8.0, None]
