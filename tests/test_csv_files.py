"""CSV files with columns of their own, and the types inferred from CSV lines, on made-up rows."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from graphfold.plans.landing import csv_schema_infer, read
from graphfold.sources.csv_text import csv_scan
from graphfold.sources.csv_text import csv_schema_infer as infer

COLUMNS = "id bigint, note string, amount decimal(10,2), at timestamp, ok boolean"


def _narrowest(values):
    def whole(bits):
        return lambda v: re.fullmatch(r"-?[0-9]+", v) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)

    def instant(v):
        if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?", v, re.A):
            return False
        try:
            return bool(datetime.fromisoformat(v))
        except ValueError:
            return False

    tests = [("int", whole(32)), ("bigint", whole(64)), ("double", lambda v: re.fullmatch(r"-?(?=.*[0-9])[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?", v) and v.lstrip("-")[0] not in "eE"),
             ("timestamp", instant), ("boolean", lambda v: v.lower() in ("true", "false"))]
    return next((name for name, fits in tests if values and all(fits(v) for v in values)), "string")


def test_infer_types(spark):
    columns = {
        "a": ["1", "-2", "", "007"], "B c": ["1", "2147483648", "", ""], "d": ["1", ".5", "-2e-3", "7."], "e": ["1", "9223372036854775808", "1", "1"],
        "f": ["2026-02-28", "2026-02-28T10:00:00", "2026-02-28 23:59:59", ""], "g": ["2026-02-30", "", "", ""], "h": ["True", "false", "FALSE", ""],
        "i": ["", "", "", ""], "j": ["1 ", "1", "1", "1"], "k": ["true", "1", "", ""], "l": [".", "1", "", ""], "m": ["+1", "1", "", ""], "n": ["1e5", "e5", "", ""],
    }
    lines = ["\ufeff" + ", ".join(columns)] + [",".join(c[k] for c in columns.values()) for k in range(4)] + ["", "   ", "too,few"]
    rows = [("f", n + 1, n, line) for n, line in enumerate(lines)] + [("only header", 1, 99, "x,x")]
    got = {(r.file, r.position): tuple(r)[2:] for r in infer(spark.createDataFrame(rows, "file string, line_no int, line_id long, line string")).collect()}
    expected = {("f", k): (name, _narrowest([v for v in values if v]), 4, sum(v != "" for v in values)) for k, (name, values) in enumerate(columns.items(), 1)}
    assert got == expected | {("only header", k): ("x", "string", 0, 0) for k in (1, 2)}


def test_infer_landed_extracts(spark, small):
    rows = csv_schema_infer(spark, small).collect()
    ages = [r for r in rows if r.name.lower() == "age"]
    assert ages and len(rows) == len({(r.file, r.position) for r in rows}) and {r.type for r in rows} <= {"int", "bigint", "double", "string"}
    assert {r.file for r in rows} == {r.file for r in read(spark, small, "csv_lines").where("line_no = 1").select("file").distinct().collect()}


def test_quoted_field_with_a_line_separator_loses_its_quotes(spark):
    rows = [("f", 1, 1, "name,place,age"), ("f", 2, 2, '"a\u2028b","c",5')]
    got = csv_scan(spark.createDataFrame(rows, "file string, line_no int, line_id long, line string")).collect()
    assert [(r.name, r.place, r.age) for r in got] == [("a\u2028b", "c", 5)]
