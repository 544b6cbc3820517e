"""A plain character-by-character reading of the landing rules, used as an
independent check of the Spark loader."""

from __future__ import annotations

import datetime as dt
import re

from encore.schemas import DOUBLE, LONG, TS

_LONG = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split(line: str):
    """Decoded fields of a line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            buf, raw_start = [], i
            while i < n and line[i] != ",":
                if line[i] == "\\":
                    if i + 1 >= n:
                        return None
                    buf.append(line[i + 1])
                    i += 2
                else:
                    buf.append(line[i])
                    i += 1
            raw = line[raw_start:i]
            fields.append(None if raw in ("", "\\N") else "".join(buf))
            if i == n:
                return fields
            i += 1


def convert(value, dtype):
    """(typed value, failed)"""
    if value is None or dtype not in (LONG, DOUBLE, TS):
        return value, False
    if value == "":
        return None, False
    if dtype == LONG:
        t = value.strip(" ")
        if _LONG.fullmatch(t) and -(2**63) <= int(t) < 2**63:
            return int(t), False
        return None, True
    if dtype == DOUBLE:
        t = value.strip(" ")
        if _DOUBLE.fullmatch(t):
            return float(t), False
        return None, True
    if _TS.fullmatch(value):
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"), False
        except ValueError:
            return None, True
    return None, True


def parse(line: str, table):
    """(row, None) for an accepted line, (None, reason) for a rejected one."""
    fields = split(line)
    if fields is None:
        return None, "syntax"
    if len(fields) != len(table.columns):
        return None, "arity"
    row, bad_type, bad_len = [], False, False
    for v, c in zip(fields, table.columns):
        typed, failed = convert(v, c.dtype)
        bad_type |= failed
        if c.limit is not None and v is not None and len(v) > c.limit:
            bad_len = True
        row.append(typed)
    if bad_type:
        return None, "type"
    if bad_len:
        return None, "length"
    return tuple(row), None
