"""Dated deliveries and CSV folders against plain Python over the same lines."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import defaultdict
from pathlib import Path

from encore.plans import deliveries
from encore.plans.loads import load_folder
from encore.schemas import BY_NAME, CUSTOMER, STAGING
from encore.sources.files import read_lines
from encore.sources.warehouse import Warehouse
from tests.brute_csv import parse, split
from tests.conftest import data_dir


def accepted(spark, root, name):
    """(file, line number, row) of the accepted lines of a table's delivered files, in order."""
    table = BY_NAME[name]
    rows = spark.read.parquet(f"{root}/delivery_line.parquet").collect()
    lines = sorted({(r.FileName, r.LineNumber, r.Line) for r in rows if r.FileName.endswith(f"/{name}.csv")})
    return [(f, n, parse(line, table)[0]) for f, n, line in lines if n > 1 and line and parse(line, table)[1] is None]


def test_customer_history(spark):
    root = data_dir("sf0.001")
    at = [CUSTOMER.column_names.index(c) for c in deliveries.VERSIONED]
    states = defaultdict(dict)
    for file, _, row in accepted(spark, root, "Customer"):
        if row[0] is not None:
            states[row[0]][dt.date.fromisoformat(file[:10])] = tuple(row[i] for i in at)
    want = set()
    for customer, by_date in states.items():
        versions = []
        for date in sorted(by_date):
            if not versions or versions[-1][1] != by_date[date]:
                versions.append((date, by_date[date]))
        ends = [v[0] for v in versions[1:]] + [None]
        want |= {(customer, *state, date, end, end is None) for (date, state), end in zip(versions, ends)}
    got = [tuple(r) for r in deliveries.run_customer_history(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(want) > len(states)


def test_customer_identity(spark):
    root = data_dir("sf0.001")
    rows = [(r.CustomerId, r.Email, r.Phone) for r in spark.read.parquet(f"{root}/store_customer.parquet").collect()]
    email, phone = CUSTOMER.column_names.index("Email"), CUSTOMER.column_names.index("Phone")
    rows += [(row[0], row[email], row[phone]) for _, _, row in accepted(spark, root, "Customer")]
    person = {i: i for i, _, _ in rows if i is not None}
    holders = defaultdict(set)
    for i, mail, number in rows:
        if i is not None:
            holders["e", (mail or "").strip(" ").lower()].add(i)
            holders["p", re.sub("[^0-9]", "", number or "")].add(i)
    changed = True
    while changed:
        changed = False
        for (_, value), ids in holders.items():
            least = min(person[i] for i in ids)
            if value and any(person[i] != least for i in ids):
                person.update(dict.fromkeys(ids, least))
                changed = True
    size = defaultdict(int)
    for p in person.values():
        size[p] += 1
    got = sorted(tuple(r) for r in deliveries.run_customer_identity(spark, root).collect())
    assert got == sorted((i, p, size[p]) for i, p in person.items())
    assert max(size.values()) > 1


def test_incremental_refresh_counts_and_tables(spark):
    root = data_dir("sf0.001")
    first = sorted(map(tuple, deliveries.run_incremental_refresh(spark, root).collect()))
    want = []
    wh = Warehouse(spark)
    for table in deliveries.DELIVERED:
        key = table.column_names[0]
        base = spark.read.parquet(f"{root}/{table.stored}.parquet").select(*table.column_names)
        known = {r[0] for r in base.select(key).collect()}
        lines = spark.read.parquet(f"{root}/delivery_line.parquet").where(f"FileName like '%/{table.name}.csv'").distinct().collect()
        rejected = defaultdict(int)
        for r in lines:
            rejected[r.FileName[:10]] += bool(r.LineNumber > 1 and r.Line and parse(r.Line, table)[1])
        rows, ids = accepted(spark, root, table.name), defaultdict(set)
        for file, _, row in rows:
            ids[file[:10]].add(row[0])
        added = {}
        for file, _, row in rows:
            if row[0] is not None and (table is CUSTOMER or row[0] not in known and row[0] not in added):
                added[row[0]] = row
        kept = [tuple(r) for r in base.collect() if table is not CUSTOMER or r[0] not in added]
        got = wh.table(table.name).select(*table.column_names).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, kept + list(added.values())))
        for date in sorted(rejected):
            new = ids[date] - known - {None}
            want.append((dt.date.fromisoformat(date), table.name, len(new), len(ids[date] - {None}) - len(new), rejected[date]))
            known |= new
    assert first == sorted(want)
    assert wh.table("fact_invoiceline").count() == wh.table("InvoiceLine").count()
    assert sorted(map(tuple, deliveries.run_incremental_refresh(spark, root).collect())) == first


def test_refresh_searches_the_stored_table_once(spark):
    """Made-up tables and deliveries with repeated and missing ids, a bad line and a file without rows."""
    folder = tempfile.mkdtemp()
    tables = {t.stored: spark.createDataFrame([], t.schema) for t in STAGING}
    held = [(1, 1, 1, 1.0, 1), (1, 1, 1, 1.0, 1), (2, 1, 1, 1.0, 1), (None, 1, 1, 1.0, 1)]
    spark.createDataFrame(held, BY_NAME["InvoiceLine"].schema).write.parquet(f"{folder}/lines")
    tables["invoice_line"] = spark.read.parquet(f"{folder}/lines")
    files = {
        "2025-01-06/000/InvoiceLine.csv": ["1,7,7,1,1", "5,7,7,1,1", "5,8,8,1,1", ",7,7,1,1", "6,7"],
        "2025-01-13/000/InvoiceLine.csv": ["5,9,9,1,1", "", "6,9,9,1,1"],
        "2025-01-13/000/Track.csv": [],
    }
    lines = [(name, at, line) for name, data in files.items() for at, line in enumerate(["header", *data], 1)]
    wh = Warehouse(spark, "refresh_test", tempfile.mkdtemp())
    log = deliveries.incremental_refresh(tables, spark.createDataFrame(lines, "FileName string, LineNumber long, Line string"), wh)
    first, second = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    assert sorted(map(tuple, log.collect())) == [(first, "InvoiceLine", 1, 1, 1), (second, "InvoiceLine", 1, 1, 0), (second, "Track", 0, 0, 0)]
    assert sorted(map(repr, map(tuple, wh.table("InvoiceLine").collect()))) == sorted(map(repr, [*held, (5, 7, 7, 1.0, 1), (6, 9, 9, 1.0, 1)]))
    # The log needs the delivered ids that were stored, not the stored table again.
    assert log.inputFiles() and not any("/lines/" in file for file in log.inputFiles())


def test_folder_load(spark):
    # Made-up files: quotes, rejects, blank lines, both line ends and none at the end of a file.
    folder = Path(tempfile.mkdtemp()) / "in box+1%"
    texts = {
        "a/Artist.csv": b"ArtistId,Name\r\n1,Ann\r\n\r\n2,\"B, \"\"C\"\"\"\r\nx,y\r\n3,\\N",
        "b c/Artist.csv": "ArtistId,Name\n4,Zoë\n5\n".encode(),
        "Genre.csv": b"GenreId,Name\n" + b"".join(b"%d,genre %d\r\n" % (i, i) for i in range(3000)),
        "notes.csv": b"not,a\ntable,file\n",
        "Album.csv": b"",
    }
    for name, data in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    want = {}
    for name, data in texts.items():
        table = BY_NAME.get(Path(name).stem)
        for number, line in enumerate(data.decode().replace("\r\n", "\n").split("\n"), 1):
            if table and number > 1 and line:
                reason = parse(line, table)[1]
                want[name, number] = (reason, None if reason else split(line))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    wh = Warehouse(spark, schema="folder_test", location=tempfile.mkdtemp())
    try:
        for bytes_ in ("1000", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_)
            got = load_folder(spark, str(folder), wh).collect()
            assert len(got) == len(want)
            assert {(r.FileName, r.LineNumber): (r.Reason, r.Fields) for r in got} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r.ArtistId for r in wh.table("Artist").collect()) == [1, 2, 3, 4]
    assert wh.table("Genre").count() == 3000 and all(wh.exists(t.name) for t in STAGING)
    assert sorted(r.Reason for r in wh.table("load_rejects").collect()) == ["arity", "type"]
    assert read_lines(spark, str(folder)).where("FileName = 'notes.csv'").count() == 2
