"""A table of holdings by day that deliveries update: one row per portfolio, position and NAV date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.functions.terms import utc_date
from graphfold.plans.merge import replace_rows

KEYS = ["portfolio_id", "position_id", "nav_date"]


def holdings_by_day(held: DataFrame) -> DataFrame:
    """(portfolio_id, position_id, nav_date, valuation_id, shares, method) of held positions with a NAV time.

    Of several valuations of a day the one with the latest NAV time counts,
    then the greatest valuation_id, then the greatest batch.
    """
    v = F.col("HeldPosition")
    return held.where(v["navDateTime"].isNotNull()).groupBy(
        F.col("Portfolio.id").alias("portfolio_id"), F.col("Position.id").alias("position_id"),
        utc_date(v["navDateTime"]).alias("nav_date"),
    ).agg(F.max(F.struct(
        v["navDateTime"].alias("at"), v["id"].alias("valuation_id"), "batch", v["shares"].alias("shares"), v["method"].alias("method"),
    )).alias("last")).select(*KEYS, "last.valuation_id", "last.shares", "last.method")


def apply_delivery(rows: DataFrame, number: int, path: str) -> DataFrame:
    """Write a delivery's rows (KEYS, valuation_id, shares) to the table at path; returns the table.

    A row replaces the stored one with its portfolio, position and NAV date,
    or is added; the other rows stay.  The table lies in folders by NAV date,
    so a delivery rewrites only the days it names.
    """
    new = rows.select(*KEYS, "valuation_id", "shares", F.lit(number).alias("delivery"))
    replace_rows(new, path, KEYS, "nav_date")
    return rows.sparkSession.read.schema(new.schema).parquet(path).select(*new.columns)
