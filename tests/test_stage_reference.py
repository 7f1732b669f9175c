"""The staged-CSV parse equals a plain Python parser of the same record rules."""

import datetime as dt
import os
import re

import pytest

from lakeshore.schemas import TRIP_COLUMNS
from lakeshore.sources.stage import lenient_trip_records, rejected_trip_records
from lakeshore.sources.tables import read_table

FORMATS = [(re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), "%Y-%m-%d %H:%M:%S"),
           (re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"), "%Y-%m-%dT%H:%M:%S.%f"),
           (re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), "%m/%d/%Y %H:%M")]


def split_record(line: str) -> list[str | None]:
    """Fields of one record: quoted fields with doubled quotes, unquoted fields
    with backslash escapes, empty fields as None."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        value = None
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                value, i = "".join(buf), j + 1
        if value is None:
            buf = []
            while i < n and line[i] != ",":
                if line[i] == "\\" and i + 1 < n:
                    buf.append(line[i + 1])
                    i += 2
                elif line[i] == "\\":
                    i += 1
                else:
                    buf.append(line[i])
                    i += 1
            value = "".join(buf)
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1  # the separating comma


def convert(text, dtype):
    if text is None:
        return True, None
    name = dtype.simpleString()
    try:
        if name == "bigint":
            return True, int(text.strip())
        if name == "double":
            return True, float(text.strip())
        if name == "timestamp_ntz":
            for pattern, fmt in FORMATS:
                if pattern.match(text):
                    return True, dt.datetime.strptime(text, fmt)
            return False, None
    except ValueError:
        return False, None
    return True, text


def reference(lines):
    kept, rejected = {}, {}
    for path, line_no, line in lines:
        fields = split_record(line)
        values, ok = [], True
        for i, (_, dtype) in enumerate(TRIP_COLUMNS):
            good, v = convert(fields[i] if i < len(fields) else None, dtype)
            ok &= good
            values.append(v)
        if ok:
            kept[(path, line_no)] = tuple(values)
        if len(fields) != len(TRIP_COLUMNS):
            rejected[(path, line_no)] = "field_count"
        elif not ok:
            rejected[(path, line_no)] = "conversion"
    return kept, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_reference(spark, data_dir, folder):
    lines = read_table(spark, os.path.join(data_dir, folder), "staged_trip_lines")
    want_kept, want_rejected = reference([(r["file_path"], r["line_no"], r["line"])
                                          for r in lines.select("file_path", "line_no", "line").collect()])
    names = [n for n, _ in TRIP_COLUMNS]
    got_kept = {(r["file_path"], r["line_no"]): tuple(r[n] for n in names)
                for r in lenient_trip_records(lines).collect()}
    got_rejected = {(r["file_path"], r["line_no"]): r["reason"]
                    for r in rejected_trip_records(lines, strict=True).collect()}
    assert got_kept == want_kept
    assert got_rejected == want_rejected
