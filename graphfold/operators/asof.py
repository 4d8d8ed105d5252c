"""As-of joins: to each time the latest value of the same key that is not later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def as_of(times: DataFrame, values: DataFrame, key: list[str], time: str) -> DataFrame:
    """times with a column value: that of the latest row of values with the same key and no later time, or null.

    times holds key and time, values also value, once per key and time; nulls
    in either match nothing.  A key may have any number of rows: each day is
    resolved by itself, and what lasts from earlier days is carried over one
    row per day.  Equal times of a key are resolved once and joined back.
    """
    day = F.floor(F.unix_micros(time) / DAY)
    asked = times.select(*key, time).dropna().distinct().withColumn("_day", day)
    values = values.select(*key, time, "value").dropna(subset=[*key, time]).withColumn("_day", day)
    # Structs, for a value that is there may itself hold nulls.
    found = F.struct(F.col(time).alias("at"), "value")

    last = values.groupBy(*key, "_day").agg(F.max_by(found, time).alias("_last"))
    days = asked.select(*key, "_day").distinct().join(last, [*key, "_day"], "full")
    before = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_carried", F.last("_last", True).over(before)).drop("_last")

    both = asked.select(*key, "_day", time, F.lit(1).alias("_asks"), F.lit(None).cast(values.select(found).schema[0].dataType).alias("_found"))
    both = both.unionByName(values.select(*key, "_day", time, F.lit(0).alias("_asks"), found.alias("_found")))
    so_far = Window.partitionBy(*key, "_day").orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    today = both.withColumn("_today", F.last("_found", True).over(so_far)).where("_asks = 1")
    resolved = today.join(carried, [*key, "_day"]).select(*key, time, F.coalesce("_today", "_carried")["value"].alias("value"))
    return times.join(resolved, [*key, time], "left")
