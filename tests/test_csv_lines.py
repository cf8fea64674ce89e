"""The CSV line parser against a plain character-by-character parser."""

from collections import Counter

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.conftest import folder
from tidewater import sales
from tidewater.plans import loads

LINES_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                           StructField("line", StringType())])
NUMERIC = {"Revenue": 2**63, "Units_sold": 2**63, "Day": 2**31, "Month": 2**31, "YEAR": 2**31}


def split_raw(text):
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == "\\" and i + 1 < len(text):
                cur.append(text[i:i + 2])
                i += 2
                continue
            if c == '"':
                quoted = False
            cur.append(c)
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        else:
            if c == '"':
                quoted = True
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def value(raw):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        inner, out, i = raw[1:-1], [], 0
        while i < len(inner):
            if inner[i] == "\\" and i + 1 < len(inner):
                out.append(inner[i + 1])
                i += 2
            else:
                out.append(inner[i])
                i += 1
        raw = "".join(out)
    return raw or None


def strict_int(text, bound):
    s = text.strip(" \t\n\r\f\v")
    body = s[1:] if s.startswith("-") else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None, True
    v = int(s)
    return (v, False) if -bound <= v < bound else (None, True)


def brute_force(lines):
    """(accepted rows, rejected (file, line_no, reason)) by the parsing rules."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    accepted, rejected = [], []
    for f, rows in files.items():
        rows.sort()
        header_text = rows[0][1][:-1] if rows[0][1].endswith("\r") else rows[0][1]
        header = [value(r) for r in split_raw(header_text)]
        for n, line in rows[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text == "" or text == header_text:
                continue
            raw = split_raw(text)
            if len(raw) != len(header):
                rejected.append((f, n, line, "field_count"))
                continue
            by_name = dict(zip(header, (value(r) for r in raw)))
            out, bad = [], False
            for csv_name, col in sales.CSV_COLUMN_MAP:
                v = by_name.get(csv_name)
                if col in NUMERIC and v is not None:
                    v, wrong = strict_int(v, NUMERIC[col])
                    bad = bad or wrong
                out.append(v)
            if bad:
                rejected.append((f, n, line, "bad_number"))
            else:
                accepted.append(tuple(out[[c for _, c in sales.CSV_COLUMN_MAP].index(c)]
                                      for c in sales.SOURCE_COLUMNS))
    return accepted, rejected


# Made up for the test: headers in two column orders, quoting, escapes,
# carriage returns, blank and repeated header lines and malformed numbers.
EDGE_LINES = [
    ("a.csv", 1, "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name\r"),
    ("a.csv", 2, 'B1,D1,Alp-M1,900,3,DT00001,1,1,2021,North,"Hill, Vale & Co",Alpha\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name\r"),
    ("a.csv", 5, ',D1,Alp-M1, 12 ,-1,DT00002,31,2,2021,"",  spaced  ,""\r'),
    ("a.csv", 6, 'B2,D1,Alp-M1,1e3,1,DT00002,1,1,2021,North,x,y\r'),
    ("a.csv", 7, 'B2,D1,Alp-M1,7,223,1,DT00002,1,1,2021,North,x,y\r'),
    ("a.csv", 8, 'B3,"D\\"9",X,99999999999999999999,1,DT00003,1,1,2021,N,"a\\\\b",z\r'),
    ("a.csv", 9, 'B3,D9,X,5,2147483648,DT00003,1,1,2021,N,"a,b",z\r'),
    ("a.csv", 10, 'B3,D9,X,5,2,DT00003,1,1,2147483648,N,"a,b",z\r'),
    ("b.csv", 1, "Branch_ID,DealerName,Product_Name,Day,Model_ID,Year,BranchName,Date_ID,Revenue,Units_Sold,Month,Dealer_ID"),
    ("b.csv", 2, 'B4,"Lake ""Cars""",Beta,5,Bet-M1,2022,East,DT00004,600,2,1,D2'),
    ("b.csv", 3, "B5,x,y,1,M,2022,E,DT00005,N/A,2,1,D3"),
    ("b.csv", 4, "B6,x,y,1,M,2022,E,DT00006,-0,2,1,"),
    ("b.csv", 5, 'B7,"open quote,y,1,M,2022,E,DT00006,1,2,1,D3'),
    ("b.csv", 6, "B8,x,y,1,M,2022,E,DT00006,3.0,2,1,D3"),
]


def _check(spark, lines):
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    accepted, rejected = brute_force(lines)
    classified = loads.classify_lines(df)
    got_ok = classified.where("reason IS NULL").select(*sales.SOURCE_COLUMNS).collect()
    got_bad = classified.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason").collect()
    assert Counter(tuple(r) for r in got_ok) == Counter(accepted)
    assert Counter(tuple(r) for r in got_bad) == Counter(rejected)


def test_edge_lines(spark):
    _check(spark, EDGE_LINES)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_lines(spark, data):
    lines = [tuple(r) for r in spark.read.parquet(folder(data) + "/raw_sales_lines.parquet").collect()]
    _check(spark, lines)


def test_quarantine_and_late_rows_reports(spark):
    path = folder("sf0.01")
    lines = [tuple(r) for r in spark.read.parquet(path + "/raw_sales_lines.parquet").collect()]
    accepted, rejected = brute_force(lines)
    got = loads.quarantine_bad_csv_lines(spark, path).collect()
    assert Counter(tuple(r) for r in got) == Counter(rejected)
    lo = spark.read.parquet(path + "/load_watermark.parquet").agg({"last_load": "max"}).first()[0]
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    late = loads.late_rows_report(spark, path).collect()
    date_index = sales.SOURCE_COLUMNS.index("Date_ID")
    expected = sum(1 for row in accepted if row[date_index] is not None and row[date_index] <= lo)
    assert len(late) == expected
    assert all(r["Date_ID"] <= lo for r in late)
