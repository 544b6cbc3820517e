"""The tolerant loader: field rules, reject reasons and load invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.schemas import STAGING, Column, StagingTable, LONG, TEXT
from encore.sources import landing
from tests import brute_csv
from tests.conftest import data_dir, rows_match

PROBE = StagingTable("Probe", "probe", (Column("id", LONG), Column("name", TEXT, 20), Column("n", LONG)))

# Made-up lines for the test, several deliberately broken: (line, expected
# outcome), a tuple of values or a reject reason.
CASES = [
    ('1,"a, b",1', (1, "a, b", 1)),
    ('2,"say ""hi"", ok",2', (2, 'say "hi", ok', 2)),
    ("3,,3", (3, None, 3)),
    ('4,"",4', (4, "", 4)),
    ("5,pad ,5", (5, "pad ", 5)),
    ("6,a\\,b,6", (6, "a,b", 6)),
    ("7,\\N,7", (7, None, 7)),
    ("x,bad,8", "type"),
    ("9,short", "arity"),
    ("10,long,1,2", "arity"),
    ("11,ok,zz", "type"),
    ('12,"c:\\",12', (12, "c:\\", 12)),
    ("13,a\\\\b,13", (13, "a\\b", 13)),
    ("14,tail,", (14, "tail", None)),
    ("15,abcdefghijklmnopqrstu,15", "length"),
    ('16,"open,16', "syntax"),
    ("17,Žofia’s,17", (17, "Žofia’s", 17)),
    (" 18 ,spaced id,+18", (18, "spaced id", 18)),
    ('19,"x"y,19', "syntax"),
    ('"20",quoted id,""', (20, "quoted id", None)),
    ("21,exactly-twenty-chr,21", (21, "exactly-twenty-chr", 21)),
]


def _lines(spark, lines, name="Probe.csv"):
    rows = [(f"delivery-001/{name}", 1, "id,name,n")]
    rows += [(f"delivery-001/{name}", i + 2, line) for i, line in enumerate(lines)]
    rows.append((f"delivery-001/{name}", len(lines) + 2, ""))
    return spark.createDataFrame(rows, "FileName string, LineNumber long, Line string")


def test_probe_cases(spark):
    parsed = landing.parse_landing(_lines(spark, [c[0] for c in CASES]), [PROBE])
    got = {r["LineNumber"]: r for r in parsed.collect()}
    assert len(got) == len(CASES)  # header and blank line never appear
    accepted = {r["LineNumber"]: tuple(r)[2:] for r in landing.typed_rows(parsed, PROBE, with_position=True).collect()}
    for i, (line, want) in enumerate(CASES):
        n = i + 2
        if isinstance(want, str):
            assert got[n]["Reason"] == want, line
            assert n not in accepted
        else:
            assert got[n]["Reason"] is None, line
            assert accepted[n] == want, line
        assert brute_csv.parse(line, PROBE) == ((want, None) if not isinstance(want, str) else (None, want))


def test_accepted_rows_carry_position(spark):
    rows = landing.accepted_rows(_lines(spark, ["1,a,1", "2,b,2"]), PROBE, with_position=True).collect()
    assert sorted((r["LineNumber"], r["id"]) for r in rows) == [(2, 1), (3, 2)]


def _brute(lines_rows, table):
    acc, rej = [], []
    for fname, lineno, line in lines_rows:
        if lineno == 1 or line == "":
            continue
        if landing_name(fname) != table.name:
            continue
        row, reason = brute_csv.parse(line, table)
        if reason is None:
            acc.append(row)
        else:
            rej.append((fname, lineno, line, reason))
    return acc, rej


def landing_name(fname: str) -> str:
    base = fname.replace("\\", "/").rsplit("/", 1)[-1]
    return base[:-4] if base.endswith(".csv") else ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_table_matches_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = spark.read.parquet(f"{root}/landing_line.parquet")
    raw = [tuple(r) for r in lines.collect()]
    parsed = landing.parse_landing(lines)
    rejects = [tuple(r) for r in parsed.where("Reason IS NOT NULL").select("FileName", "LineNumber", "Line", "Reason").collect()]
    all_rej = []
    for t in STAGING:
        acc, rej = _brute(raw, t)
        all_rej += rej
        got = [tuple(r) for r in landing.typed_rows(parsed, t).collect()]
        ok, msg = rows_match(got, acc)
        assert ok, f"{t.name}: {msg}"
    ok, msg = rows_match(rejects, all_rej)
    assert ok, msg
    assert {r[3] for r in rejects} <= set(landing.REASONS)


def test_projection_does_not_change_rows(spark):
    lines = spark.read.parquet(f"{data_dir()}/landing_line.parquet")
    for t in STAGING:
        rows = landing.accepted_rows(lines, t)
        assert rows.count() == rows.select(t.columns[0].name).count() == len(rows.select(t.columns[-1].name).collect())


def test_counts_add_up(spark):
    lines = spark.read.parquet(f"{data_dir()}/landing_line.parquet")
    counts = {r["TableName"]: (r["Accepted"], r["Rejected"]) for r in landing.load_counts(lines).collect()}
    assert set(counts) == {t.name for t in STAGING}
    data = (
        lines.where("LineNumber != 1 AND Line != ''")
        .groupBy(landing.file_table_name(F.col("FileName")).alias("t"))
        .count()
        .collect()
    )
    for r in data:
        if r["t"] in counts:
            assert sum(counts[r["t"]]) == r["count"]


def test_more_loader_cases(spark):
    from encore.schemas import INVOICE, MEDIA_TYPE

    header = ",".join(INVOICE.column_names)
    good = "1,2,2021-02-28 10:00:00,a,b,c,NO,1,1.5"
    rows = [
        # A made-up delivery spread over two folders, with odd values.
        ("d1/Invoice.csv", 1, "some,other,header,names"),
        ("d1/Invoice.csv", 2, good),
        ("d1/Invoice.csv", 3, "2,2,2021-02-30 10:00:00,a,b,c,NO,1,1.5"),  # no such day
        ("d1/Invoice.csv", 4, "3,2,2021-02-28,a,b,c,NO,1,1.5"),  # date without time
        ("d1/Invoice.csv", 5, "4,2,2021-02-28 10:00:00,a,b,c,NO,1,abc"),  # not a number
        ("d1/Invoice.csv", 6, "5,2,2021-02-28 10:00:00,a,b,c,NO,1, 2.5 "),  # spaces around a number
        ("d1/Invoice.csv", 7, "6,2,2021-02-28 10:00:00," + "x" * 10_000 + ",b,c,NO,1,1.5"),  # very long text
        ("d1/Invoice.csv", 8, "7,2,2021-02-28 10:00:00," + "y" * 200 + ",b,c,NO,1,1.5"),  # exactly at the limit
        ("d1/Invoice.csv", 9, ""),
        ("d2/Invoice.csv", 1, header),
        ("d2/Invoice.csv", 2, "8,2,2021-03-01 00:00:00,a,b,c,SK,1,-1e2"),
        ("d3/Invoice.csv", 1, header),  # a file with only its header
        ("d3/MediaType.csv", 1, "MediaTypeId,Name"),
        ("d3/MediaType.csv", 2, "1," + "m" * 101),  # over the shorter limit of media type names
    ]
    lines = spark.createDataFrame(rows, "FileName string, LineNumber long, Line string")
    parsed = {(r["FileName"], r["LineNumber"]): r["Reason"] for r in landing.parse_landing(lines).collect()}
    assert parsed == {
        ("d1/Invoice.csv", 2): None,
        ("d1/Invoice.csv", 3): "type",
        ("d1/Invoice.csv", 4): "type",
        ("d1/Invoice.csv", 5): "type",
        ("d1/Invoice.csv", 6): None,
        ("d1/Invoice.csv", 7): "length",
        ("d1/Invoice.csv", 8): None,
        ("d2/Invoice.csv", 2): None,
        ("d3/MediaType.csv", 2): "length",
    }
    totals = {r["InvoiceId"]: r["Total"] for r in landing.accepted_rows(lines, INVOICE).collect()}
    assert totals == {1: 1.5, 5: 2.5, 7: 1.5, 8: -100.0}
    counts = {r["TableName"]: (r["Accepted"], r["Rejected"]) for r in landing.load_counts(lines).collect()}
    assert counts["Invoice"] == (4, 4)
    assert counts["MediaType"] == (0, 1)
    assert counts["Track"] == (0, 0)  # no file at all
    assert landing.accepted_rows(lines, MEDIA_TYPE).count() == 0


def _render(table) -> list:
    """Spark expressions writing each column as a CSV field under the landing rules."""
    from encore.schemas import DOUBLE, LONG, TS

    fields = []
    for c in table.columns:
        col = F.col(c.name)
        if c.dtype == TS:
            text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        elif c.dtype in (LONG, DOUBLE):
            text = col.cast("string")
        else:
            quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
            needs_quotes = (col == "") | col.rlike(r'[,"\\]') | (col == "\\N")
            text = F.when(needs_quotes, quoted).otherwise(col)
        fields.append(F.coalesce(text, F.lit("")))
    return fields


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_survive_a_csv_round_trip(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for t in STAGING:
        original = spark.read.parquet(f"{root}/{t.stored}.parquet").select(*t.column_names)
        lines = original.select(
            F.lit(f"roundtrip/{t.name}.csv").alias("FileName"),
            (F.monotonically_increasing_id() + 2).alias("LineNumber"),
            F.concat_ws(",", *_render(t)).alias("Line"),
        )
        back = [tuple(r) for r in landing.accepted_rows(lines, t).collect()]
        within = original
        for c in t.columns:
            if c.limit is not None:
                within = within.where(F.col(c.name).isNull() | (F.length(c.name) <= c.limit))
        ok, msg = rows_match(back, [tuple(r) for r in within.collect()])
        assert ok, f"{t.name}: {msg}"


def test_random_lines_match_brute_force(spark):
    import random

    rng = random.Random(7)
    pieces = ["a", "b", " ", ",", '"', '""', "\\", "\\N", "1", "-2", "3.5", "Ž", "x" * 25, ""]
    lines = []
    for _ in range(3000):
        lines.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))))
    rows = [("fuzz/Probe.csv", 1, "id,name,n")] + [("fuzz/Probe.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "FileName string, LineNumber long, Line string")
    got = {r["LineNumber"]: r["Reason"] for r in landing.parse_landing(df, [PROBE]).collect()}
    values = {r["LineNumber"]: tuple(r)[2:] for r in landing.typed_rows(landing.parse_landing(df, [PROBE]), PROBE, with_position=True).collect()}
    for i, line in enumerate(lines):
        n = i + 2
        if line == "":
            assert n not in got
            continue
        row, reason = brute_csv.parse(line, PROBE)
        assert got[n] == reason, repr(line)
        if reason is None:
            assert values[n] == row, repr(line)
