"""Reports that value positions: checks against prices, gains, top holdings, history and restatements.

They start from flattened valuations, the latest valuation of each position
and the asset each position owns (see holdings), which callers store once for
all reports.  Sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.functions.terms import utc_date
from graphfold.operators.asof import as_of
from graphfold.operators.exposure import TOTAL_TYPE

TOP_HOLDINGS = 10


def _assets(assets: DataFrame) -> DataFrame:
    return assets.where("asset is not null").select("batch", F.col("position").alias("position_id"), "asset", "short_name")


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double, null where whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def valuation_price_check(flat: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Each valuation's local market value against its shares at the closing price of that time.

    prices: closing prices of instruments (instrument, observed_at, currency,
    amount, version).  The latest price in the value's currency not after
    nav_time counts; of equal times the greatest version, then the greatest
    amount.  ratio = local_value / (shares * price); 1 means they agree.
    """
    is_local = (F.col("price_type") == vocab.MARKET_VALUE_LOCAL) & F.col("amount").isNotNull()
    valuations = (
        flat.where("nav_time is not null and shares is not null")
        .groupBy("batch", "position_id", "valuation_id")
        .agg(F.first("nav_time").alias("nav_time"), F.first("shares").alias("shares"),
             F.min(F.when(is_local, F.struct("price_id", "amount", "currency"))).alias("local"))
        .join(_assets(assets).drop("short_name"), ["batch", "position_id"])
        .select("*", F.col("local.amount").alias("local_value"), F.col("local.currency").alias("currency"))
    )
    best = F.max(F.struct("version", "amount"))
    prices = prices.where("amount is not null").groupBy(
        F.col("instrument").alias("asset"), "currency", F.col("observed_at").alias("nav_time")).agg(best.alias("best"))
    prices = prices.select("asset", "currency", "nav_time", F.struct(F.col("best.amount").alias("price"), F.col("nav_time").alias("priced_at")).alias("value"))
    priced = as_of(valuations, prices, ["asset", "currency"], "nav_time")
    product = F.col("shares").cast("double") * F.col("value.price").cast("double")
    return priced.select(
        "batch", "position_id", "valuation_id", "asset", "nav_time", "shares", "local_value", "currency",
        F.col("value.price").alias("price"), F.col("value.priced_at").alias("priced_at"),
        ratio(F.col("local_value"), product).alias("ratio"))


def unrealised_gains(latest: DataFrame, costs: DataFrame) -> DataFrame:
    """Each position's latest base-currency market value less its cost.

    The cost is the base-currency price of the position's latest cost
    valuation in the same batch (ties: greatest cost_valuation, then smallest
    price_id).  Positions without a value or a cost keep their row.
    """
    costs = costs.where((F.col("price_type") == vocab.COST_VALUE_BASE) & F.col("amount").isNotNull())
    once = costs.groupBy("batch", "position", "nav_time", "cost_valuation").agg(F.min(F.struct("price_id", "amount")).alias("price"))
    last = once.groupBy("batch", F.col("position").alias("position_id")).agg(F.max(F.struct("nav_time", "cost_valuation", "price")).alias("cost"))
    rows = latest.join(last, ["batch", "position_id"], "left").withColumn("cost", F.col("cost.price.amount"))
    gain = (F.col("base_value") - F.col("cost")).cast(TOTAL_TYPE)
    return rows.select("portfolio_id", "position_id", "nav_time", "base_value", "cost", gain.alias("gain"), ratio(gain, F.col("cost")).alias("gain_ratio"))


def portfolio_top_holdings(latest: DataFrame, assets: DataFrame, top: int = TOP_HOLDINGS) -> DataFrame:
    """The largest holdings of each portfolio on its latest day, with their share of all its holdings.

    A holding is an asset with all positions that own it, or a position
    without one.  Ranks go by value, then by the holding's code points.
    """
    valued = latest.where("base_value is not null").withColumn("nav_date", utc_date("nav_time"))
    day = valued.groupBy("portfolio_id").agg(F.max("nav_date").alias("nav_date"))
    holdings = (
        valued.join(day, ["portfolio_id", "nav_date"]).join(_assets(assets), ["batch", "position_id"], "left")
        .groupBy("portfolio_id", "nav_date", F.coalesce("asset", "position_id").alias("holding"))
        .agg(F.min("short_name").alias("short_name"), F.sum("base_value").cast(TOTAL_TYPE).alias("value"))
    )
    totals = holdings.groupBy("portfolio_id").agg(F.sum("value").alias("total"))
    order = Window.partitionBy("portfolio_id").orderBy(F.desc("value"), "holding")
    first = holdings.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return first.join(totals, "portfolio_id").select(
        "portfolio_id", "rank", "nav_date", "holding", "short_name", "value", ratio(F.col("value"), F.col("total")).alias("weight"))


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """The price quotes that are closing prices with an amount and a time."""
    return quotes.where((F.col("price_class") == vocab.OFFICIAL_CLOSING_PRICE) & F.col("amount").isNotNull() & F.col("observed_at").isNotNull())


def latest_quote() -> Column:
    """Aggregate: the quote with the latest time, then the greatest version (null lowest), then the greatest quote_id."""
    return F.max(F.struct("observed_at", "version", "quote_id", "amount", "currency"))


def held_shares(latest: DataFrame, assets: DataFrame) -> DataFrame:
    """(portfolio_id, position_id, asset, shares) of the positions whose shares and asset are known."""
    return latest.where("shares is not null").join(_assets(assets), ["batch", "position_id"]).select(
        "portfolio_id", "position_id", "asset", "shares")


def portfolio_value_history(held: DataFrame, quotes: DataFrame) -> DataFrame:
    """What today's holdings were worth at each day's closing prices, per portfolio, day and currency.

    A quote holds from its day until a day with a later one.  Only its first
    day and the day that ends it are joined with the positions, as an addition
    and a removal; running sums over the days then give all values, so
    positions are never paired with days.
    """
    quotes = closing_quotes(quotes)
    days = quotes.select(utc_date("observed_at").alias("day")).distinct()
    daily = quotes.groupBy(F.col("instrument").alias("asset"), utc_date("observed_at").alias("day")).agg(latest_quote().alias("q"))
    until = F.lead("day").over(Window.partitionBy("asset").orderBy("day"))
    spans = daily.select("asset", "day", until.alias("until"), F.col("q.amount").alias("amount"), F.col("q.currency").alias("currency"))
    turns = spans.select("asset", "currency", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("sign"), "amount"), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"), "amount")))).where("day is not null")

    shares = held.groupBy("portfolio_id", "asset").agg(F.sum("shares").cast("decimal(26,6)").alias("shares"), F.count(F.lit(1)).alias("positions"))
    change = turns.join(shares, "asset").groupBy("portfolio_id", "currency", "day").agg(
        F.sum(F.col("sign") * F.col("positions")).alias("positions"),
        F.sum((F.col("shares") * F.col("amount")).cast(TOTAL_TYPE) * F.col("sign")).cast(TOTAL_TYPE).alias("value"))
    order = Window.partitionBy("portfolio_id", "currency").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last_day = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    worth = change.select(
        "portfolio_id", "currency", F.col("day").alias("since"), F.coalesce(F.date_sub(F.lead("day").over(order), 1), last_day).alias("to"),
        F.sum("value").over(so_far).cast("double").alias("value"), F.sum("positions").over(so_far).alias("positions")).where("positions > 0")
    each = worth.select("portfolio_id", F.explode(F.sequence("since", "to")).alias("day"), "currency", "value", "positions")
    return each.join(days, "day", "left_semi").select("portfolio_id", "day", "currency", "value", "positions")


def restatement(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Market values that differ between two results of portfolio_market_value; a missing one is null."""
    key = ["portfolio_id", "nav_date", "price_type", "currency"]
    sides = reported.select(*key, F.col("market_value").alias("reported"), F.lit(None).cast(TOTAL_TYPE).alias("restated")).unionByName(
        restated.select(*key, F.lit(None).cast(TOTAL_TYPE).alias("reported"), F.col("market_value").alias("restated")))
    both = sides.groupBy(*key).agg(F.max("reported").alias("reported"), F.max("restated").alias("restated"))
    change = F.coalesce("restated", F.lit(0)) - F.coalesce("reported", F.lit(0))
    return both.where(~F.col("reported").eqNullSafe(F.col("restated"))).withColumn("change", change.cast(TOTAL_TYPE))
