"""Single rows that once broke or bent a whole job; all of them are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphfold.functions.terms import decimal_value, iso_instant
from graphfold.operators.profile import graph_diff
from graphfold.sources.csv_text import split_fields
from graphfold.sources.jsonld import jsonld_scan
from graphfold.sources.ntriples import malformed_counts, ntriples_scan

GRAPH = "batch string, s string, p string, o string, o_kind string, datatype string, lang string"


def test_escapes_in_statements(spark):
    lines = ['<a:s> <a:p> "x\\ud83d\\ude00y" .', '<a:s> <a:p> "\\ud83d" .', '<a:s> <a:p> "\\UFFFFFFFF" .', '<a:s> <a:p> "\\\\ud83d" .', "<a:\x01b> <a:p> \"v\" ."]
    table = spark.createDataFrame([("b", line) for line in lines], "batch string, line string")
    assert {(r["s"], r["o"]) for r in ntriples_scan(table).collect()} == {("a:s", "x\U0001f600y"), ("a:s", "\\ud83d"), ("a:\x01b", "v")}
    assert malformed_counts(table).first()["malformed"] == 2


def test_final_newline_makes_a_value_invalid(spark):
    row = spark.createDataFrame([("1.5\n", "2026-10-01T00:00:00Z\n", "1.5")], "d string, t string, ok string")
    assert row.select(decimal_value("d"), iso_instant("t")).first()[:] == (None, None)
    assert row.select(decimal_value("ok").cast("double")).first()[0] == 1.5


def test_long_and_broken_quoted_fields(spark):
    long = 'a""b,' * 200_000
    row = spark.createDataFrame([(f'"{long}",x,"ab"cd',)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert row == [long.replace('""', '"'), "x", '"ab"cd']


def test_days_with_blank_nodes_alone_count(spark):
    name = "landing/ntriples/f/2026-10-0{}/x.nt"
    rows = [(name.format(1), "a", "p", "o", "iri", None, None), (name.format(2), "_:x", "p", "o", "iri", None, None), (name.format(3), "a", "p", "o", "iri", None, None)]
    found = {(str(r["day"]), r["change"]) for r in graph_diff(spark.createDataFrame(rows, GRAPH)).collect()}
    assert found == {("2026-10-02", "removed"), ("2026-10-03", "added")}
