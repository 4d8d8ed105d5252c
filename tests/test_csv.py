"""CSV extracts against a plain-Python reading of the same lines."""

from __future__ import annotations

import bruteforce as bf
from graphfold.plans import landing
from graphfold.sources import csv_text
from helpers import bag, spark_rows


def _expected(spark, folder):
    rows = [(r.line_id, r.file, r.line_no, r.line) for r in landing.read(spark, folder, "csv_lines").collect()]
    return bf.csv_rows(rows)


def test_csv_scan_and_bad_rows(spark, small, odd):
    for folder in (small, odd):
        good, bad = _expected(spark, folder)
        lines = landing.read(spark, folder, "csv_lines")
        assert spark_rows(csv_text.csv_scan(lines)) == bag(good)
        assert spark_rows(csv_text.csv_bad_rows(lines)) == bag(bad)


def test_quoted_fields_and_reordered_header(spark):
    # Made-up extract lines: a reordered header with a byte-order mark, quoting and bad ages.
    rows = [
        (1, "f", 1, "﻿Age, Name ,place\r"),
        (2, "f", 2, '42,"Smith, ""J""",Oslo'),
        (3, "f", 3, "x,Ann,Rome"),
        (4, "f", 4, "7,Bo"),
        (5, "f", 5, "   "),
        (6, "f", 6, ",  padded ,"),
        (7, "f", 7, "99999999999,Cy,Lima"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file string, line_no int, line string")
    got = {r.line_no: (r.name, r.place, r.age) for r in csv_text.csv_scan(lines).collect()}
    assert got == {2: ('Smith, "J"', "Oslo", 42), 6: ("  padded ", None, None)}
    bad = {r.line_no: r.reason for r in csv_text.csv_bad_rows(lines).collect()}
    assert bad == {3: "bad_age", 4: "field_count", 7: "bad_age"}
