"""Tolerant loading of delivered CSV lines into typed staging rows.

A delivery is a set of CSV files, one per staging table, stored line by
line in a ``landing_line`` table (FileName, LineNumber, Line).  Line 1 of
every file is its header; blank lines are skipped.  Every other line is
either accepted into the staging table named by the file's base name or
rejected with one reason, the first failing check of:

``syntax``  a quoted field is not closed, or its closing quote is not
            followed by a comma or the end of the line;
``arity``   the number of fields differs from the table's column count;
``type``    a non-empty field does not convert to its column type;
``length``  a text is longer than its column allows.

Field rules: fields are separated by commas outside double quotes.  A
quoted field's value lies between its quotes, with ``""`` read as one
quote; ``""`` alone is empty text.  An unquoted field that is empty or
exactly ``\\N`` is NULL; elsewhere a backslash keeps the next character
literally (``a\\,b`` is ``a,b``).  Text is never trimmed.  Numbers may be
surrounded by spaces.

Why not Spark's CSV reader: its ``DROPMALFORMED`` mode keeps a different
set of rows depending on which columns a query reads, it does not honour
backslash escapes in unquoted fields, and a too-long text fails the whole
write instead of one row.  Splitting each line with one regular
expression keeps the whole check in JVM expressions: one pass over the
lines, no Python, no shuffle, and the accepted rows do not depend on the
projection because the reason always reads every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import DOUBLE, LONG, STAGING, TS, StagingTable

# One field followed by its comma: a quoted field (doubled quotes inside),
# or an unquoted run of characters other than comma and backslash, where a
# backslash escapes the next character.  Possessive quantifiers keep the
# match linear in the line length.
FIELD_PATTERN = r'("(?:[^"]|"")*+"|(?!")(?:[^,\\]|\\.)*+),'

LONG_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

REASONS = ("syntax", "arity", "type", "length")


def file_table_name(file_name: Column) -> Column:
    """Base name of a landing file without ``.csv``: the staging table it feeds."""
    return F.regexp_extract(file_name, r"([^/\\]+)\.csv$", 1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that carry data: neither a header (line 1) nor blank."""
    return lines.where((F.col("LineNumber") != 1) & (F.col("Line") != ""))


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes and escapes still in place."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def decode_field(raw: Column) -> Column:
    """Value of one raw field: unquote, read NULL markers, drop escapes."""
    return (
        F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')))
        .when((raw == "") | (raw == r"\N"), F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(raw, r"\\(.)", "$1"))
    )


def convert_field(value: Column, dtype) -> tuple[Column, Column]:
    """Typed value of a decoded field, and a flag that a non-empty field failed."""
    present = value.isNotNull() & (value != "")
    if dtype == LONG:
        text = F.trim(value)
        typed = F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))
    elif dtype == DOUBLE:
        text = F.trim(value)
        typed = F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    elif dtype == TS:
        typed = F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
    else:
        return value, F.lit(False)
    return typed, present & typed.isNull()


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def _per_table(tables: list[StagingTable], build) -> Column:
    """CASE on TableName, evaluating only the matching table's expression."""
    expr = None
    for t in tables:
        cond = F.col("TableName") == t.name
        expr = F.when(cond, build(t)) if expr is None else expr.when(cond, build(t))
    return expr


def _checks_needed(tables: list[StagingTable]):
    """(position, type) pairs some table converts, and positions with a text limit."""
    typed, limited = set(), set()
    for t in tables:
        for i, c in enumerate(t.columns):
            if c.dtype in (LONG, DOUBLE, TS):
                typed.add((i, c.dtype.simpleString()))
            if c.limit is not None:
                limited.add(i)
    return sorted(typed), sorted(limited)


_TYPES = {LONG.simpleString(): LONG, DOUBLE.simpleString(): DOUBLE, TS.simpleString(): TS}


def parse_landing(lines: DataFrame, tables: list[StagingTable] | None = None) -> DataFrame:
    """Parse the data lines of the staging tables' files in one pass.

    Returns FileName, LineNumber, Line, TableName, the decoded text fields
    ``_v0`` .. ``_v{w-1}`` (w = widest table) and Reason, NULL on a line
    that is accepted.  Lines of files that feed no staging table are left
    out.

    Each line is split once, each field decoded once, and each conversion
    check made once per position (a check is shared by every table that
    has that type there); the reason then combines those flags per table.
    The parsed row leaves through a one-row ``inline`` generator: a filter
    on Reason cannot be pushed below a generator, so filtering the result
    never makes Spark repeat the split and checks inside the filter.  The
    filter on TableName still reaches the scan, so a one-table load only
    splits its own lines.
    """
    tables = list(tables or STAGING)
    width = max(len(t.columns) for t in tables)
    typed, limited = _checks_needed(tables)
    mine = data_lines(lines).select(
        "FileName", "LineNumber", "Line", file_table_name(F.col("FileName")).alias("TableName")
    ).where(F.col("TableName").isin([t.name for t in tables]))
    split = mine.select(
        "FileName", "LineNumber", "Line", "TableName", split_fields(F.col("Line")).alias("_raw")
    )
    values = [f"_v{i}" for i in range(width)]
    decoded = split.select(
        "FileName",
        "LineNumber",
        "Line",
        "TableName",
        (F.concat_ws(",", "_raw") == F.col("Line")).alias("_syntax_ok"),
        F.size("_raw").alias("_fields"),
        *[decode_field(F.get(F.col("_raw"), i)).alias(v) for i, v in enumerate(values)],
    )
    flags = decoded.select(
        "*",
        *[convert_field(F.col(f"_v{i}"), _TYPES[name])[1].alias(f"_bad_{name}_{i}") for i, name in typed],
        *[F.length(F.col(f"_v{i}")).alias(f"_len{i}") for i in limited],
    )

    def type_fail(t: StagingTable) -> Column:
        return _any(
            [F.col(f"_bad_{c.dtype.simpleString()}_{i}") for i, c in enumerate(t.columns) if c.dtype in (LONG, DOUBLE, TS)]
        )

    def length_fail(t: StagingTable) -> Column:
        return _any(
            [F.coalesce(F.col(f"_len{i}") > c.limit, F.lit(False)) for i, c in enumerate(t.columns) if c.limit is not None]
        )

    reason = (
        F.when(~F.col("_syntax_ok"), F.lit("syntax"))
        .when(F.col("_fields") != _per_table(tables, lambda t: F.lit(len(t.columns))), F.lit("arity"))
        .when(_per_table(tables, type_fail), F.lit("type"))
        .when(_per_table(tables, length_fail), F.lit("length"))
    )
    row = F.struct(*[F.col(v) for v in values], reason.alias("Reason"))
    return flags.select("FileName", "LineNumber", "Line", "TableName", F.inline(F.array(row)))


def typed_rows(parsed: DataFrame, table: StagingTable, with_position: bool = False) -> DataFrame:
    """Accepted rows of one table from :func:`parse_landing`, typed by position."""
    mine = parsed.where((F.col("TableName") == table.name) & F.col("Reason").isNull())
    cols = [
        convert_field(F.col(f"_v{i}"), c.dtype)[0].cast(c.dtype).alias(c.name)
        for i, c in enumerate(table.columns)
    ]
    position = [F.col("FileName"), F.col("LineNumber")] if with_position else []
    return mine.select(*position, *cols)


def accepted_rows(lines: DataFrame, table: StagingTable, with_position: bool = False) -> DataFrame:
    """Typed rows of the lines a load accepts into ``table``.

    With ``with_position`` the rows also carry the FileName and LineNumber
    they came from, for loads that must pick one row among repeats.
    """
    return typed_rows(parse_landing(lines, [table]), table, with_position)


def rejected_lines(lines: DataFrame, tables: list[StagingTable] | None = None) -> DataFrame:
    """Rejected lines with FileName, LineNumber, Line and Reason."""
    return (
        parse_landing(lines, tables)
        .where(F.col("Reason").isNotNull())
        .select("FileName", "LineNumber", "Line", "Reason")
    )


def load_counts(lines: DataFrame) -> DataFrame:
    """Accepted and rejected data lines per staging table, zeros included."""
    parsed = parse_landing(lines)
    counts = parsed.groupBy("TableName").agg(
        F.count_if(F.col("Reason").isNull()).alias("Accepted"),
        F.count_if(F.col("Reason").isNotNull()).alias("Rejected"),
    )
    names = lines.sparkSession.createDataFrame([(t.name,) for t in STAGING], "TableName string")
    return names.join(counts, "TableName", "left").select(
        "TableName",
        F.coalesce("Accepted", F.lit(0)).cast("bigint").alias("Accepted"),
        F.coalesce("Rejected", F.lit(0)).cast("bigint").alias("Rejected"),
    )
