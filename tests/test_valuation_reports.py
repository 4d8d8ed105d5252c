"""Reports on values and instruments against plain restatements over the same valuations, triples and quotes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.operators.asof import as_of
from graphfold.plans import landing
from graphfold.streaming.values import live_position_values
from helpers import bag, spark_rows


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def low(v):
    """Orders null before all values."""
    return (v is not None, v)


def rows(spark, folder, name):
    return getattr(landing, name)(spark, folder).collect()


def assets(spark, folder):
    return {(r.batch, r.position): r for r in rows(spark, folder, "position_assets") if r.asset is not None}


def quotes(spark, folder):
    return [r for r in landing.read(spark, folder, "price_quotes").distinct().collect()
            if r.price_class == vocab.OFFICIAL_CLOSING_PRICE and r.amount is not None and r.observed_at is not None]


def test_valuation_price_check(spark, folder):
    owned, local, valuations = assets(spark, folder), defaultdict(list), {}
    for r in rows(spark, folder, "position_valuations_flat"):
        if r.nav_time is not None and r.shares is not None and (r.batch, r.position_id) in owned:
            key = (r.batch, r.position_id, r.valuation_id)
            valuations[key] = (r.nav_time, r.shares)
            if r.price_type == vocab.MARKET_VALUE_LOCAL and r.amount is not None:
                local[key].append((r.price_id, r.amount, r.currency))
    prices = defaultdict(list)
    for p in rows(spark, folder, "instrument_closing_prices"):
        if p.amount is not None and p.observed_at is not None and p.currency is not None:
            prices[p.instrument, p.currency].append((p.observed_at, low(p.version), p.amount))
    expected = []
    for key, (at, shares) in valuations.items():
        asset = owned[key[:2]].asset
        _, value, currency = min(local[key], default=(None, None, None))
        priced_at, _, price = max((p for p in prices[asset, currency] if p[0] <= at), default=(None, None, None))
        product = float(shares) * float(price) if price is not None else 0
        expected.append((*key, asset, at, shares, value, currency, price, priced_at, float(value) / product if product and value is not None else None))
    assert spark_rows(landing.valuation_price_check(spark, folder)) == bag(expected) and any(e[-1] for e in expected)


def test_as_of_over_many_days(spark):
    at = lambda h: datetime(2026, 1, 1) + timedelta(hours=h)
    values = [("a", at(h), h) for h in (5, 6, 30, 200)] + [("b", at(50), None), (None, at(1), 1), ("a", None, 2)]
    times = [(k, at(h)) for k in ("a", "b", "c", None) for h in (0, 5, 7, 29, 30, 100, 199, 200, 900)] + [("a", None), ("a", at(7))]
    got = as_of(spark.createDataFrame(times, "k string, t timestamp"), spark.createDataFrame(values, "k string, t timestamp, value int"), ["k"], "t")
    known = lambda k, t: max(((v[1], v[2]) for v in values if k and t and v[0] == k and v[1] and v[1] <= t), default=(None, None))[1]
    assert spark_rows(got, ["k", "t", "value"]) == bag([(k, t, known(k, t)) for k, t in times])


def test_unrealised_gains(spark, folder):
    costs = defaultdict(list)
    for r in rows(spark, folder, "cost_valuations"):
        if r.price_type == vocab.COST_VALUE_BASE and r.amount is not None:
            costs[r.batch, r.position].append(r)
    expected = []
    for r in rows(spark, folder, "latest_position_valuation"):
        mine = sorted(costs[r.batch, r.position_id], key=lambda c: c.price_id)
        cost = max(mine, key=lambda c: (low(c.nav_time), c.cost_valuation)).amount if mine else None
        gain = r.base_value - cost if cost is not None and r.base_value is not None else None
        expected.append((r.portfolio_id, r.position_id, r.nav_time, r.base_value, cost, gain, float(gain) / float(cost) if gain is not None and cost else None))
    assert spark_rows(landing.unrealised_gains(spark, folder)) == bag(expected) and any(e[5] for e in expected)


def test_portfolio_top_holdings(spark, folder):
    owned = assets(spark, folder)
    by_portfolio = defaultdict(list)
    for r in rows(spark, folder, "latest_position_valuation"):
        if r.base_value is not None:
            by_portfolio[r.portfolio_id].append(r)
    expected = []
    for portfolio, held in by_portfolio.items():
        day, value, names = max(r.nav_time.date() for r in held), Counter(), defaultdict(set)
        for r in held:
            if r.nav_time.date() == day:
                asset = owned.get((r.batch, r.position_id))
                holding = asset.asset if asset else r.position_id
                value[holding] += r.base_value
                names[holding] |= {asset.short_name} - {None} if asset else set()
        total = sum(value.values())
        for rank, (holding, v) in enumerate(sorted(value.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            expected.append((portfolio, rank, day, holding, min(names[holding], default=None), v, float(v) / float(total) if total else None))
    assert spark_rows(landing.portfolio_top_holdings(spark, folder)) == bag(expected) and max(e[1] for e in expected) == 10


def held(spark, folder):
    owned = assets(spark, folder)
    return [(r.portfolio_id, r.position_id, owned[r.batch, r.position_id].asset, r.shares) for r in rows(spark, folder, "latest_position_valuation")
            if r.shares is not None and (r.batch, r.position_id) in owned]


def newest(quotes):
    return max(quotes, key=lambda q: (q.observed_at, low(q.version), q.quote_id), default=None)


def test_portfolio_value_history(spark, folder):
    closing, of = quotes(spark, folder), defaultdict(list)
    for q in closing:
        of[q.instrument].append(q)
    value, positions = Counter(), Counter()
    for day in {q.observed_at.date() for q in closing}:
        for portfolio, _, asset, shares in held(spark, folder):
            q = newest([q for q in of[asset] if q.observed_at.date() <= day])
            if q:
                value[portfolio, day, q.currency] += shares * q.amount
                positions[portfolio, day, q.currency] += 1
    got = {(r.portfolio_id, r.day, r.currency): (r.value, r.positions) for r in rows(spark, folder, "portfolio_value_history")}
    assert {k: v[1] for k, v in got.items()} == dict(positions)
    assert all(v[0] == pytest.approx(float(value[k]), abs=1e-3) for k, v in got.items())


def test_live_position_values(spark, folder, tmp_path):
    of = defaultdict(list)
    for q in quotes(spark, folder):
        of[q.instrument].append(q)
    expected = []
    for portfolio, position, asset, shares in held(spark, folder):
        q = newest(of[asset])
        expected.append((portfolio, position, asset, shares, *((q.quote_id, q.amount, q.currency, q.observed_at) if q else [None] * 4)))
    table = landing.read(spark, folder, "price_quotes")
    source, positions = str(tmp_path / "quotes"), landing._held_shares(spark, folder)
    for part, order in enumerate(("quote_id % 3 = 1", "quote_id % 3 = 0 or quote_id % 7 = 1", "quote_id % 3 = 2")):  # late and repeated quotes
        table.where(order).write.mode("append").parquet(f"{source}/{part}")
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        got = live_position_values(stream, positions, str(tmp_path / "values"), str(tmp_path / "checkpoint"))
    assert spark_rows(got, got.columns[:-1]) == bag(expected)
    assert got.where("abs(value - shares * price) > 0.001 or (value is null) != (price is null)").count() == 0


def test_late_delivery_restatement(spark, folder, tmp_path):
    docs = landing.read(spark, folder, "ld_documents")
    docs.where("received_at <= as_of + interval 72 hours").write.parquet(str(tmp_path / "ld_documents.parquet"))
    key = lambda r: (r.portfolio_id, r.nav_date, r.price_type, r.currency)
    reported, restated = ({key(r): r.market_value for r in rows(spark, f, "portfolio_market_value")} for f in (str(tmp_path), folder))
    expected = [(*k, reported.get(k), restated.get(k), (restated.get(k) or 0) - (reported.get(k) or 0)) for k in reported.keys() | restated.keys() if reported.get(k) != restated.get(k)]
    assert spark_rows(landing.late_delivery_restatement(spark, folder)) == bag(expected)


def test_instrument_master(spark, folder):
    day = {r.batch: r.as_of for r in landing.read(spark, folder, "ld_documents").groupBy("batch").agg(F.max("as_of").alias("as_of")).collect()}
    values, tags, links, instruments = defaultdict(dict), defaultdict(set), defaultdict(set), set()
    for t in landing.ld_graph(spark, folder).collect():
        links[t.batch, t.s, t.p].add(t.o)
        if t.p == vocab.HAS_TAG and t.o_kind == "literal":
            tags[t.batch, t.s].add(t.o)
        if t.p == vocab.HAS_OWNED_ASSET and t.o_kind == "iri":
            instruments.add(t.o)
    named = {vocab.HAS_SHORT_NAME: "short_name", vocab.IS_ISSUED_BY: "issuer", vocab.HAS_COUNTRY_OF_RISK: "country",
             vocab.IS_IDENTIFIED_BY: "identifiers", vocab.IS_CLASSIFIED_BY: "classifications", vocab.HAS_RATING_SCORE: "ratings"}
    for (batch, s, p), targets in links.items():
        if s in instruments and p in named:
            tagged = {tag for o in targets for tag in tags[batch, o]}
            value = tagged if p in (vocab.HAS_SHORT_NAME, vocab.IS_IDENTIFIED_BY, vocab.HAS_RATING_SCORE) else targets
            if value:
                values[s, named[p]][day[batch], batch] = min(value) if p in list(named)[:3] else tuple(sorted(value))
    expected = []
    for i in instruments:
        mine = {a: values.get((i, a), {}) for a in named.values()}
        latest = [v[max(v)] if v else None for v in mine.values()]
        expected.append((i, *latest, tuple(sorted(a for a, v in mine.items() if len(set(v.values())) > 1)), len({b for v in mine.values() for b in v})))
    assert spark_rows(landing.instrument_master(spark, folder)) == bag(expected)


def test_graph_schema_summary(spark, folder):
    g = landing.nt_graph(spark, folder).collect()
    made_up = [("b", "x", "p", "y", "iri", None, None), ("b", "x", "p", "1", "literal", None, "en"), ("b", "y", vocab.RDF_TYPE, "C", "iri", None, None),
               ("b", "y", vocab.RDF_TYPE, "D", "iri", None, None), ("b", "y", "p", "y", "iri", None, None), ("c", "y", "p", "_:z", "bnode", None, None)]
    from graphfold.operators.profile import graph_schema_summary
    for triples, got in ((g, landing.graph_schema_summary(spark, folder)), (made_up, graph_schema_summary(spark.createDataFrame(made_up, landing.nt_graph(spark, folder).schema)))):
        classes = defaultdict(set)
        for b, s, p, o, kind, _, _ in triples:
            if p == vocab.RDF_TYPE and kind == "iri":
                classes[b, s].add(o)
        links, subjects = Counter(), defaultdict(set)
        for b, s, p, o, kind, datatype, lang in triples:
            if p != vocab.RDF_TYPE:
                literal = datatype or (vocab.RDF_LANG_STRING if lang else vocab.XSD_STRING)
                for target in [("datatype", literal)] if kind == "literal" else [("class", c) for c in classes.get((b, o), {None})]:
                    for c in classes.get((b, s), {None}):
                        links[c, p, *target] += 1
                        subjects[c, p, *target].add((b, s))
        assert spark_rows(got) == bag([(*k, n, len(subjects[k])) for k, n in links.items()])


