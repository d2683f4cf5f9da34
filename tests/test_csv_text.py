"""Raw CSV parsing, schema inference and row ordinals against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from tripspark.plans import csv_files
from tripspark.sources.csv_text import GREEN_CSV_TYPES, number_rows, parse_lines
from sql_check import assert_same_rows

NULLS = {"", "NA", "N/A", "NaN"}


def split_line(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip()
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"').strip()
        out.append(t)
    return out


def parse_value(text, kind):
    if text is None:
        return None, True
    if kind == "string":
        return text, True
    if kind == "bigint":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return None, False
        return int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)), True
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None, False
        return float(text), True
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?", text)
    if not m:
        return None, False
    try:
        frac = int(((m.group(7) or ".")[1:] + "000000")[:6])
        return dt.datetime(*map(int, m.groups()[:6]), frac), True
    except ValueError:
        return None, False


def plain_python_parse(lines: pd.DataFrame):
    heads = {r.file_name: split_line(r.line.rstrip("\r")) for r in lines[lines.line_no == 0].itertuples()}
    out = []
    for r in lines[lines.line_no >= 1].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "" or r.file_name not in heads:
            continue
        header = heads[r.file_name]
        fields = split_line(text)
        month = re.search(r"\d{4}-\d{2}", r.file_name).group(0)
        values, error = {}, None
        if len(fields) != len(header):
            error = "fields"
        else:
            raw = {h: (None if f in NULLS else f) for h, f in zip(header, fields)}
            for h in header:
                if h in GREEN_CSV_TYPES:
                    v, ok = parse_value(raw.get(h), GREEN_CSV_TYPES[h])
                    if not ok and error is None:
                        error = h
                    values[h] = v
        if error is not None:
            values = {}
        out.append((r.file_name, r.line_no, month, *[values.get(c) for c in GREEN_CSV_TYPES], error))
    return out


def _norm(rows):
    def fix(v):
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    return sorted([tuple(fix(v) for v in r) for r in rows], key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_parse_matches_plain_python(spark, request, scale):
    f = request.getfixturevalue(scale)
    lines_pd = pd.read_parquet(f"{f}/green_csv_lines.parquet")
    want = _norm(plain_python_parse(lines_pd))
    got_df = csv_files.parse_green_csv_lines_query(spark, f)
    got = _norm([tuple(r) for r in got_df.collect()])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


def test_parse_handles_quotes_padding_and_order(spark):
    # Made-up lines for the test: a swapped header, padded and quoted fields, NA tokens,
    # a short line, a bad timestamp and a carriage return.
    header = "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,DOLocationID,PULocationID,trip_distance"
    rows = [
        ("f_2020-11_000.csv", 0, header + "\r"),
        ("f_2020-11_000.csv", 1, ' 2.0 ,2020-11-01 10:00:00,"2020-11-01 10:05:00.25", "N" ,7,8,"1.5"\r'),
        ("f_2020-11_000.csv", 2, "1,2020-11-01 10:00:00,2020-11-01 10:05:00,N,7,8"),
        ("f_2020-11_000.csv", 3, "1,junk,2020-11-01 10:05:00,N,7,8,NA"),
        ("f_2020-11_000.csv", 4, '"x ""y"", z",2020-11-01 10:00:00,,N/A,7,8,NaN'),
        ("f_2020-11_000.csv", 5, "\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = {r.line_no: r for r in parse_lines(lines).collect()}
    assert set(out) == {1, 2, 3, 4}
    r1 = out[1]
    assert (r1.VendorID, r1.DOLocationID, r1.PULocationID, r1.store_and_fwd_flag, r1.trip_distance) == (2, 7, 8, "N", 1.5)
    assert r1.lpep_dropoff_datetime == dt.datetime(2020, 11, 1, 10, 5, 0, 250000)
    assert r1.error is None
    assert out[2].error == "fields" and out[2].VendorID is None
    assert out[3].error == "lpep_pickup_datetime"
    assert out[4].error == "VendorID"


def test_infer_schema_matches_plain_python(spark, folder):
    lines_pd = pd.read_parquet(f"{folder}/green_csv_lines.parquet")
    want = []
    for fname, grp in lines_pd.groupby("file_name"):
        header = split_line(grp[grp.line_no == 0].line.iloc[0].rstrip("\r"))
        cols = [[] for _ in header]
        for r in grp[grp.line_no >= 1].itertuples():
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if text == "":
                continue
            fields = split_line(text)
            if len(fields) != len(header):
                continue
            for i, v in enumerate(fields):
                if v not in NULLS:
                    cols[i].append(v)
        for i, h in enumerate(header):
            vals = cols[i]
            if h in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
                kind = "timestamp_ntz"
            elif not vals:
                kind = "double"
            elif all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
                kind = "bigint"
            elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
                kind = "double"
            else:
                kind = "string"
            want.append((fname, i, h, kind))
    got = sorted(tuple(r) for r in csv_files.infer_csv_schema_query(spark, folder).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_number_file_rows_matches_sql(spark, request, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(csv_files.number_file_rows_query(spark, f), f, csv_files.NUMBER_FILE_ROWS_SQL)


def test_ordinals_span_many_partitions(spark):
    # One file of 5,000 rows spread over many range partitions still numbers 0..4999 in order.
    df = spark.range(5000).selectExpr("'one' AS file_name", "id * 3 AS line_no", "'x' AS line")
    lines = df.unionByName(spark.createDataFrame([("one", 0, "h")], "file_name string, line_no bigint, line string"))
    got = sorted((r["line_no"], r["index"]) for r in number_rows(lines.repartition(16)).collect())
    assert got == [(3 * i, i - 1) for i in range(1, 5000)]
