"""Graph operators against plain-Python computations over the same triples."""

from __future__ import annotations

import pytest

import graph_reference as ref
from graphfold import vocab
from graphfold.operators import holdings, match, profile, traverse
from graphfold.plans import landing
from helpers import bag, spark_rows


@pytest.fixture(scope="module")
def graphs(spark, small, odd):
    out = {}
    for name, folder in (("small", small), ("odd", odd)):
        g = landing.ld_graph(spark, folder)
        out[name] = (g, {tuple(r) for r in g.collect()})
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_portfolio_positions(graphs, which):
    g, triples = graphs[which]
    got = spark_rows(holdings.portfolio_positions(g))
    assert got == bag(ref.portfolio_positions(triples))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nodes_of_type_and_required_property(graphs, which):
    g, triples = graphs[which]
    assert spark_rows(match.nodes_of_type(g, vocab.FUND_PORTFOLIO)) == bag(ref.portfolios(triples))
    tags = ref.tags(triples)
    holders = {(b, s) for b, s, p, o, k, d, l in triples if p == ref.HAS_CONSTITUENT and (b, s) in ref.portfolios(triples)}
    expected = bag((b, s, tags.get((b, s))) for b, s in holders)
    nodes = holdings.constituent_edges(g).select("batch", "node").distinct()
    assert spark_rows(match.required_property(g, nodes, vocab.HAS_TAG)) == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fund_of_funds_closure(graphs, which):
    g, triples = graphs[which]
    assert spark_rows(traverse.fund_of_funds_closure(g)) == bag(ref.closure(triples))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_portfolio_subgraph(graphs, which):
    g, triples = graphs[which]
    assert spark_rows(traverse.portfolio_subgraph(g)) == bag(ref.subgraph(triples))


def test_graph_components(spark, small):
    g = landing.nt_graph(spark, small)
    triples = {tuple(r) for r in g.collect()}
    assert spark_rows(traverse.graph_components(g)) == bag(ref.components(triples))


def test_triple_sample_is_reproducible_and_near_one_percent(spark, small):
    g = landing.nt_graph(spark, small)
    a = spark_rows(profile.triple_sample(g, 0.01, seed=7))
    b = spark_rows(profile.triple_sample(g.repartition(5), 0.01, seed=7))
    assert a == b
    per_p = {r.p: r["count"] for r in g.groupBy("p").count().collect()}
    kept = {}
    for row in a:
        kept[row[2]] = kept.get(row[2], 0) + 1
    for p, n in per_p.items():
        assert abs(kept.get(p, 0) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_held_positions(graphs, which):
    g, triples = graphs[which]
    held = holdings.held_positions(g)
    rows = held.select(
        "batch", "Portfolio.id", "Position.id", "HeldPosition.id", "HeldPosition.type", "HeldPosition.navDateTime",
        "HeldPosition.shares", "HeldPosition.method", "HeldPosition.prices").collect()
    assert bag(tuple(r) for r in rows) == bag(ref.held_positions(triples))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_look_through_positions(graphs, which):
    g, triples = graphs[which]
    assert spark_rows(traverse.look_through_positions(g)) == bag(ref.look_through(triples))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_inverse_link_mismatch(graphs, which):
    g, triples = graphs[which]
    assert spark_rows(profile.inverse_link_mismatch(g)) == bag(ref.inverse_mismatch(triples, vocab.INVERSE_PAIRS))


def test_graph_diff(spark, small, odd):
    for folder in (small, odd):
        g = landing.nt_graph(spark, folder)
        triples = {tuple(r) for r in g.collect()}
        assert spark_rows(profile.graph_diff(g)) == bag(ref.graph_diff(triples))
