"""Keyed updates of stored tables, from deliveries and from streams, on made-up rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

from graphfold.plans.updates import apply_delivery

DAY1, DAY2 = date(2026, 11, 1), date(2026, 11, 2)


def test_deliveries_replace_and_add_by_day(spark, tmp_path):
    path = str(tmp_path / "holdings")
    schema = "portfolio_id string, position_id string, nav_date date, valuation_id string, shares decimal(20,6)"
    deliveries = [
        [("P", "a", DAY1, "v1", 10), ("P", "b", DAY1, "v2", 5), ("Q", "a", DAY1, "v3", 1), ("P", "a", DAY2, "v4", 9)],
        [("P", "a", DAY1, "v5", 11), ("P", "c", DAY2, "v6", None)],
        [],
        [("P", "c", DAY2, "v7", 2)],
    ]
    expected = {}
    for number, rows in enumerate(deliveries):
        rows = [(*r[:4], None if r[4] is None else Decimal(r[4])) for r in rows]
        expected |= {r[:3]: (*r[3:], number) for r in rows}
        for _ in range(2):  # again without effect
            table = apply_delivery(spark.createDataFrame(rows, schema), number, path)
            got = [tuple(r) for r in table.collect()]
            assert sorted(got, key=str) == sorted((k + v for k, v in expected.items()), key=str)


def test_copies_are_dropped_and_results_stay(spark):
    from graphfold.session import copies_dropped, cut_lineage, scratch_path, write_and_read

    before = cut_lineage(spark.range(3))
    with copies_dropped(spark):
        copy = cut_lineage(spark.range(5))
        result = write_and_read(copy.where("id > 1"), scratch_path(spark, "result"))
        files = copy.inputFiles()
    assert result.count() == before.count() == 3
    assert files and not any(Path(f.removeprefix("file://")).exists() for f in files)
