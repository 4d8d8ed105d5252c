"""Plan checks: no Python evaluation, no Cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from graphfold.plans import landing

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    "portfolio_positions", "held_positions", "position_valuations_flat", "latest_position_valuation",
    "portfolio_market_value", "issuer_exposure", "country_exposure", "currency_exposure", "implied_fx_rates",
    "position_assets", "cost_valuations", "valuation_changes_flat", "instrument_closing_prices",
    "dangling_links", "inverse_link_mismatch", "graph_diff", "iri_compact", "csv_scan", "batch_profile",
    "document_arrival_windows", "manifest_latest_state", "price_latest_version", "jsonld_export",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_nodes(spark, small, name):
    plan = _plan(getattr(landing, name)(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_predicate_filter_reaches_the_stored_graph_scan(spark, small):
    plan = _plan(landing.triple_match(spark, small))
    assert "PushedFilters: [IsNotNull(p), EqualTo(p,https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/hasTag)]" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(landing.late_document_report(spark, small))
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
