"""Readers against plain-Python restatements, on landed tables and hand-made rows."""

from __future__ import annotations

import json
import tempfile

import bruteforce as bf
from graphfold.plans import landing
from graphfold.sources import jsonld, ntriples
from helpers import bag, spark_rows


def _ld_rows(spark, folder):
    return [(r.doc_id, r.batch, r.body) for r in landing.read(spark, folder, "ld_documents").collect()]


def test_jsonld_scan_matches_plain_reader(spark, small, odd):
    for folder in (small, odd):
        got = spark_rows(landing.jsonld_scan(spark, folder))
        assert got == bag(bf.jsonld_scan_rows(_ld_rows(spark, folder)))


def test_ntriples_scan_and_malformed_counts(spark, small, odd):
    for folder in (small, odd):
        lines = landing.read(spark, folder, "nt_lines")
        triples, bad = bf.ntriples_scan_rows([(r.batch, r.line) for r in lines.collect()])
        assert spark_rows(ntriples.ntriples_scan(lines)) == bag(triples)
        counts = {r.batch: r.malformed for r in ntriples.malformed_counts(lines).collect() if r.malformed}
        assert counts == bad


# Hand-made documents: invented identifiers, not real holdings.
CTX = {"@vocab": "http://v.example/", "@language": "EN", "x": "http://x.example/"}


def _docs(spark, *bodies, batch="b1"):
    rows = [(i + 1, batch, f"{batch}/d{i}.jsonld", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, batch string, path string, body string")


def test_jsonld_edge_cases(spark):
    single = {"@context": CTX, "@id": "x:p1", "@type": "Portfolio", "x:tag": "Bare"}
    graph = {"@context": CTX, "@graph": [
        {"@id": "_:b1", "x:amount": {"@value": "1.50", "@type": "x:dec"}},
        {"@id": "x:p2", "@type": ["x:A", "B"], "x:link": [{"@id": "_:b1"}, {"@id": "x:q"}],
         "x:name": {"@value": "v", "@language": "DE"}, "x:other": {"@id": "x:one"}},
    ]}
    unsupported = {"@context": CTX, "@graph": [{"@id": "x:z", "x:l": {"@list": ["a"]}}]}
    embedded = {"@context": CTX, "@graph": [{"@id": "x:z", "x:e": {"x:k": "v"}}]}
    df = _docs(spark, single, graph, unsupported, embedded, '{"@graph": [')
    parsed = {r.doc_id: r.status for r in jsonld.parse_documents(df).collect()}
    assert parsed == {1: "ok", 2: "ok", 3: "unsupported", 4: "unsupported", 5: "unreadable"}
    got = set(tuple(r) for r in jsonld.jsonld_scan(df).collect())
    rdf_type = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    assert ("b1", "http://x.example/p1", rdf_type, "http://v.example/Portfolio", "iri", None, None) in got
    assert ("b1", "http://x.example/p1", "http://x.example/tag", "Bare", "literal", None, "en") in got
    assert ("b1", "_:d2_b1", "http://x.example/amount", "1.50", "literal", "http://x.example/dec", None) in got
    assert ("b1", "http://x.example/p2", "http://x.example/link", "_:d2_b1", "bnode", None, None) in got
    assert ("b1", "http://x.example/p2", rdf_type, "http://v.example/B", "iri", None, None) in got
    assert ("b1", "http://x.example/p2", "http://x.example/name", "v", "literal", None, "de") in got
    assert not any(t[1] == "http://x.example/z" for t in got)
    assert got == bf.jsonld_scan_rows([(r.doc_id, r.batch, r.body) for r in df.collect()])


def test_same_blank_label_in_two_documents_stays_two_nodes(spark):
    a = {"@context": CTX, "@graph": [{"@id": "_:b1", "x:v": "1"}]}
    df = _docs(spark, a, a)
    subjects = {r.s for r in jsonld.jsonld_scan(df).collect()}
    assert subjects == {"_:d1_b1", "_:d2_b1"}


def test_ntriples_escapes_and_kinds(spark):
    # Made-up statements covering escapes, language tags and malformed lines.
    lines = [
        '<http://a> <http://p> "tab\\there \\"q\\" \\\\ \\u00e9 \\U0001F600" .',
        '_:n1 <http://p> "Hi"@EN-gb .',
        '<http://a> <http://p> _:n1 .',
        '<http://a> <http://p> "5"^^<http://www.w3.org/2001/XMLSchema#integer> .\r',
        '<http://a b> <http://p> <http://c> .',
        '<http://a> <http://p> <http://c>',
        '# a comment',
        '   ',
    ]
    df = spark.createDataFrame([("f", x) for x in lines], "batch string, line string")
    got = set(tuple(r) for r in ntriples.ntriples_scan(df).collect())
    assert ("f", "http://a", "http://p", 'tab\there "q" \\ é 😀', "literal", None, None) in got
    assert ("f", "_:n1", "http://p", "Hi", "literal", None, "en-gb") in got
    assert ("f", "http://a", "http://p", "_:n1", "bnode", None, None) in got
    assert len(got) == 4
    assert ntriples.malformed_counts(df).collect()[0].malformed == 2


def _canonical_blank(rows):
    """Rename blank labels by first appearance in a sorted listing, per batch."""
    names, out = {}, set()
    for r in sorted(rows, key=lambda t: tuple("" if x is None else x for x in t)):
        fixed = list(r)
        for i in (1, 3):
            if fixed[i] is not None and fixed[i].startswith("_:"):
                fixed[i] = "_:blank"
        out.add(tuple(fixed))
    return out


def _objects(spark, *bodies):
    return {(r.s, r.p.rpartition("/")[2], r.o, r.datatype and r.datatype.rpartition("#")[2]) for r in jsonld.jsonld_scan(_docs(spark, *bodies)).collect()}


def test_jsonld_keeps_text_and_takes_valid_json(spark):
    body = '''{"@context": {"x": "http://x/"}, "@graph": [{"@id": "x:a", "x:n": [1.50, 1E3, -07, true, null], "x:m": 0}]}'''
    assert _objects(spark, body) == set()  # -07 is no JSON number
    assert _objects(spark, body.replace("-07", "-7"), '{"@id": "http://x/b", "http://x/k": "old", "http://x/k": "new"}') == {
        ("http://x/a", "n", "1.50", "double"), ("http://x/a", "n", "1E3", "double"), ("http://x/a", "n", "-7", "integer"),
        ("http://x/a", "n", "true", "boolean"), ("http://x/a", "m", "0", "integer"), ("http://x/b", "k", "new", None)}
    value = '{"@id": "http://x/a", "http://x/k": {"@value": 1.50}, "http://x/half": "\\ud800x", "http://x/none": {"@value": null}}'
    assert _objects(spark, value) == {("http://x/a", "k", "1.50", None), ("http://x/a", "half", "?x", None)}


def test_jsonld_nodes_without_id_stay_apart(spark):
    graph = [{"http://x/k": "1"}, {"http://x/k": "2"}, {"@id": "_:node0", "http://x/k": "3"}, {"@id": "_:n1_0", "http://x/k": "4"}]
    assert len({s for s, *_ in _objects(spark, {"@graph": graph}, {"@graph": graph})}) == 8


def test_jsonld_reports_what_it_does_not_support(spark):
    node = {"@id": "x:a", "x:k": "v"}
    contexts = [[{"x": "http://x/"}], "http://remote/context", {"x": {"@id": "http://x/", "@type": "@id"}}, None, {}]
    df = _docs(spark, *({"@context": c, "@graph": [node]} for c in contexts), "[1]", "[" * 100_000, "NaN", "", '{"@graph": ["text"]}')
    status = {r.doc_id: r.status for r in jsonld.parse_documents(df).collect()}
    assert list(status.values()) == ["unsupported"] * 3 + ["ok"] * 2 + ["unsupported"] * 2 + ["unreadable"] * 2 + ["unsupported"]
