"""The holdings job, reloads, loads and streams, on small hand-made landings."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from graphfold.plans import manifest
from graphfold.plans.landing import job_tables
from graphfold.sources.jsonld import jsonld_scan

FUND = "https://spec.edmcouncil.org/fibo/ontology/SEC/Funds/CollectiveInvestmentVehicles/FundPortfolio"
CTX = {
    "@vocab": "https://custody.example.test/",
    "fibo-fnd-arr-arr": "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Arrangements/",
    "lcc-lr": "https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/",
}


def _doc(pid, tag, holdings):
    # Made-up portfolio and holding ids for the test.
    node = {"@id": f"https://custody.example.test/fundPortfolio/{pid}", "@type": FUND,
            "fibo-fnd-arr-arr:hasConstituent": [{"@id": f"https://custody.example.test/holding/{h}"} for h in holdings]}
    if tag is not None:
        node["lcc-lr:hasTag"] = tag
    return json.dumps({"@context": CTX, "@graph": [node]})


def _landing(spark):
    rows = [
        (1, "good/", "good/a.jsonld", _doc("P1", "Alpha", ["h1", "h2"])),
        (2, "good/", "good/b.jsonld", _doc("P2", "Beta", ["h2"])),
        (3, "untagged/", "untagged/a.jsonld", _doc("P3", None, ["h3"])),
        (4, "broken/", "broken/a.jsonld", '{"@graph": ['),
    ]
    return spark.createDataFrame(rows, "doc_id long, batch string, path string, body string")


def test_manifest_merge_inserts_only_new_batches(spark):
    t = job_tables(spark, "mergetest")
    seed = spark.createDataFrame([("u0", "good/", "complete", "2026-01-01T00:00:00Z")], manifest.MANIFEST_SCHEMA)
    seed.write.mode("append").saveAsTable(t.manifest)
    cand = manifest.state_rows(_landing(spark), "u1", manifest.INITIATED, datetime(2026, 2, 1, tzinfo=timezone.utc))
    inserted = {r.batch for r in manifest.merge_new_batches(cand, t.manifest).collect()}
    assert inserted == {"untagged/", "broken/"}
    assert manifest.merge_new_batches(cand, t.manifest).count() == 0
    assert spark.table(t.manifest).count() == 3


def test_arrival_stream_matches_replay_when_each_arrival_is_a_micro_batch(spark, small):
    from graphfold.plans.landing import read
    from graphfold.streaming.arrivals import arrival_counts, arrival_counts_stream
    from helpers import spark_rows

    docs = read(spark, small, "ld_documents")
    base = tempfile.mkdtemp(prefix="arrivals-")
    src = os.path.join(base, "src")
    times = sorted({r.received_at for r in docs.select("received_at").distinct().collect()})
    for i, t in enumerate(times):
        docs.filter(F.col("received_at") == F.lit(t)).write.parquet(os.path.join(src, f"arrival={i:05d}"))
    stream = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(src, "*")))
    got = arrival_counts_stream(stream, os.path.join(base, "counted"), os.path.join(base, "marks"),
                                os.path.join(base, "cp"))
    assert spark_rows(got) == spark_rows(arrival_counts(docs))


def test_manifest_append_and_csv_load_write_what_they_return(spark, small):
    from graphfold.plans import landing

    rows = landing.manifest_append(spark, small)
    assert rows.filter(~F.col("stateChangeTime").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$")).count() == 0
    assert rows.count() == landing.read(spark, small, "ld_documents").select("batch").distinct().count()
    loaded = landing.csv_batch_load(spark, small)
    assert loaded.count() == landing.csv_scan(spark, small).count()
    assert loaded.select("_loadtime").distinct().count() == 1


def _valued_doc(pid, holdings):
    # Made-up portfolio, holdings and valuations for the test: holdings maps id -> shares.
    prt = "https://ontology.holdings.example/PRT/"
    graph = [{"@id": f"https://custody.example.test/fundPortfolio/{pid}", "@type": FUND, "lcc-lr:hasTag": pid,
              "fibo-fnd-arr-arr:hasConstituent": [{"@id": f"https://custody.example.test/holding/{h}"} for h in holdings]}]
    for h, shares in holdings.items():
        graph.append({"@id": f"https://custody.example.test/holding/{h}",
                      prt + "hasPositionValuation": {"@id": f"https://custody.example.test/holding/{h}/v"}})
        graph.append({"@id": f"https://custody.example.test/holding/{h}/v",
                      prt + "hasNAVDateTime": {"@value": "2026-11-01T00:00:00Z",
                                               "@type": "http://www.w3.org/2001/XMLSchema#dateTime"},
                      "https://spec.edmcouncil.org/fibo/ontology/SEC/Equities/EquityInstruments/indicatesNumberOfShares":
                          {"@value": shares, "@type": "http://www.w3.org/2001/XMLSchema#decimal"}})
    return json.dumps({"@context": CTX, "@graph": graph})


def test_batch_changes_between_feed_days(spark):
    from graphfold.operators import holdings
    from graphfold.sources.jsonld import jsonld_scan

    rows = [
        (1, "landing/jsonld/c1/2026-11-01/run-0/", "a", _valued_doc("P", {"h1": "10", "h2": "5"})),
        (2, "landing/jsonld/c1/2026-11-02/run-0/", "b", _valued_doc("P", {"h1": "12", "h3": "1"})),
        (3, "landing/jsonld/c1/2026-11-02/run-1/", "c", _valued_doc("Q", {"h9": "1"})),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, batch string, path string, body string")
    g = jsonld_scan(docs)
    positions = holdings.portfolio_positions(g)
    flat = holdings.position_valuations_flat(holdings.held_positions(g, positions))
    got = {(r.change, r.portfolio[-1], r.position[-2:], str(r.shares), str(r.prev_shares))
           for r in holdings.batch_changes(positions, flat).collect()}
    assert got == {
        ("revalued", "P", "h1", "12.000000", "10.000000"),
        ("removed", "P", "h2", "None", "5.000000"),
        ("added", "P", "h3", "1.000000", "None"),
        ("added", "Q", "h9", "1.000000", "None"),
    }


def test_batch_changes_of_batches_without_a_date_in_their_name(spark):
    from graphfold.operators import holdings
    from graphfold.sources.jsonld import jsonld_scan

    rows = [
        (1, "landing/jsonld/c1/2026-11-01/run-0/", "a", _valued_doc("P", {"h1": "10"}), "2026-11-01 12:00:00"),
        (2, "landing/jsonld/c1/index-mandate/", "b", _valued_doc("P", {"h1": "12"}), "2026-11-02 12:00:00"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, batch string, path string, body string, at string").selectExpr("*", "timestamp(at) as_of")
    g = jsonld_scan(docs)
    positions = holdings.portfolio_positions(g)
    flat = holdings.position_valuations_flat(holdings.held_positions(g, positions))
    changes = holdings.batch_changes(positions, flat, docs).collect()
    assert [(r.change, str(r.day), str(r.shares), str(r.prev_shares)) for r in changes] == [("revalued", "2026-11-02", "12.000000", "10.000000")]


def _nt(pid, tag, *held):
    # Made-up statements for the test.
    s, typed = f"<https://custody.example.test/{pid}>", "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    lines = [f"{s} {typed} <{FUND}> ."] + [f"{s} <{CTX['fibo-fnd-arr-arr']}hasConstituent> {h} ." for h in held]
    return "\n".join(lines + [f'{s} <{CTX["lcc-lr"]}hasTag> "{tag}" .'] * bool(tag))


def test_follow_edge_leads_to_nodes_only(spark):
    from graphfold.operators.holdings import portfolios
    from graphfold.operators.match import follow_edge
    from graphfold.sources.ntriples import ntriples_scan

    g = ntriples_scan(spark.createDataFrame([("f", x) for x in _nt("P1", "A", '"a literal"', "<http://h>").split("\n")], "batch string, line string"))
    assert [r.target for r in follow_edge(g, portfolios(g), CTX["fibo-fnd-arr-arr"] + "hasConstituent").collect()] == ["http://h"]


def test_command_line(spark, tmp_path):
    from graphfold.plans.cli import main
    from graphfold.plans.landing import scratch_database

    (tmp_path / "files" / "day").mkdir(parents=True)
    (tmp_path / "files" / "day" / "a.jsonld").write_text(_doc("P1", "Alpha", ["h1"]))
    _landing(spark).write.parquet(str(tmp_path / "ld_documents.parquet"))
    folder, table = ["--folder", str(tmp_path / "files")], ["--landing", str(tmp_path)]
    for source, status, rows in ((folder + ["--batches", "day"], 0, 1), (folder + ["--batches", "day", "none"], 1, 1), (table + ["--batches", "good/"], 0, 3), (table + ["--all"], 1, 3)):
        db = scratch_database(spark, "clitest")
        assert (main([*source, "--database", db]), spark.table(f"{db}.positions").count()) == (status, rows)
