"""Readers, exports and traversals do each piece of work once and in bounded parts, on made-up rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from graphfold.operators import build, match, traverse
from graphfold.sources import jsonld
from graphfold.streaming.values import live_position_values

TRIPLES = "batch string, s string, p string, o string, o_kind string, datatype string, lang string"


def counted(spark, column):
    """The column unchanged, and a count of the rows for which it was computed."""
    seen = spark.sparkContext.accumulator(0)

    def same(value):
        seen.add(1)
        return value

    return F.udf(same, "string").asNondeterministic()(column), seen


def test_documents_are_parsed_in_small_parts(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1 << 20).alias("body"))
    together = jsonld._per_document(docs, ["doc_id"], lambda bodies, ids: {"n": pa.array([len(ids)] * len(ids), pa.int32())}, "n int").collect()
    assert len(together) == 40 and max(r.n for r in together) <= 2


def test_triples_are_compared_after_the_shuffle(spark):
    rows = [("b", "s", "p", f"o{i % 7}", "literal", None, None) for i in range(20)]
    register = spark.createDataFrame([("urn:f", "urn:c", "t", "t")] * 3, "portfolio_iri string, class_iri string, tag string, alt_tag string")
    g = spark.createDataFrame(rows, TRIPLES)
    for made, n in ((match.triple_union(g, g), 7), (build.entity_triples(register), 2)):
        after, *before = made._jdf.queryExecution().executedPlan().toString().split("Exchange")
        assert len(before) == 1 and "Aggregate" in after and "Aggregate" not in before[0]
        assert made.count() == n


def test_component_rounds_hold_no_names(spark, monkeypatch):
    stored = []
    cut = traverse.cut_lineage
    monkeypatch.setattr(traverse, "cut_lineage", lambda df: stored.append(df.schema) or cut(df))
    g = spark.createDataFrame([("b", f"n{i}", "p", f"n{i + 1}", "iri", None, None) for i in range(1, 9)], TRIPLES)
    assert {tuple(r) for r in traverse.graph_components(g).collect()} == {("b", f"n{i}", "n1", 9) for i in range(1, 10)}
    assert sum("string" in s.simpleString() for s in stored) == 1


def test_positions_are_derived_once(spark, tmp_path):
    quotes = "quote_id long, instrument string, price_class string, version long, observed_at timestamp, amount decimal(20,6), currency string"
    (tmp_path / "quotes").mkdir()
    held = spark.createDataFrame([("f", f"p{i}", "a") for i in range(6)], "portfolio_id string, position_id string, asset string")
    position, seen = counted(spark, "position_id")
    held = held.select("portfolio_id", position.alias("position_id"), "asset", F.lit(2).cast("decimal(20,6)").alias("shares"))
    from graphfold import vocab
    for day in (1, 2):
        row = spark.sql(f"select {day}L, 'a', '{vocab.OFFICIAL_CLOSING_PRICE}', 1L, timestamp'2026-01-0{day} 00:00:00', cast({day} as decimal(20,6)), 'EUR'")
        row.toDF(*(c.split()[0] for c in quotes.split(", "))).write.mode("append").parquet(str(tmp_path / "quotes"))
    stream = spark.readStream.schema(quotes).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "quotes"))
    table = live_position_values(stream, held, str(tmp_path / "values"), str(tmp_path / "checkpoint"))
    assert {r.value for r in table.collect()} == {4.0} and seen.value == 6
