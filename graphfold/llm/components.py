"""Connected components of a table of links, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component_id): every id that stands in a link, and the smallest id it reaches.

    links has two columns a and b; rows with a null and links of an id to itself
    count for nothing.  Every round points the neighbours of each id at the
    smallest of them, first the larger neighbours and then the smaller ones,
    until all ids point at the smallest of their component: about log(n)
    rounds.  Minima combine before the shuffle and joins may split a frequent
    key, so one id may have any number of links.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_point_at_roots(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        links = cut_lineage(small.where("a != b").unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)


def _all_point_at_roots(links: DataFrame) -> bool:
    """Whether every a has one smaller b that is itself no a, so that b is the smallest of its component."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    each = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return each.where("up > 1 or (up = 1 and down = 1)").agg(F.count("*")).first()[0] == 0
