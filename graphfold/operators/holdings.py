"""Portfolio, position and valuation tables shaped from the holdings graph.

All inputs are triple tables (batch, s, p, o, o_kind, datatype, lang) with
each triple once.  "Smallest" always means smallest by code point of the
object text, which makes results independent of partitioning.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.functions.terms import DECIMAL_TYPE, decimal_value, iso_instant, utc_date
from graphfold.operators.match import edges, node_attributes, nodes_of_type, required_property

PORTFOLIO_TYPE = "struct<id:string,type:string,label:string>"
POSITION_TYPE = "struct<id:string,type:string>"


def as_decimal(obj: Column) -> Column:
    """A literal struct's value as decimal(20,6) when it is an xsd:decimal."""
    return F.when(obj["datatype"] == vocab.XSD_DECIMAL, decimal_value(obj["o"]))


def as_instant(obj: Column) -> Column:
    return F.when(obj["datatype"] == vocab.XSD_DATETIME, iso_instant(obj["o"]))


def as_string(obj: Column) -> Column:
    return F.when(obj["datatype"].isNull() | (obj["datatype"] == vocab.XSD_STRING), obj["o"])


def portfolios(g: DataFrame) -> DataFrame:
    """(batch, node) of every FundPortfolio, exact class match."""
    return nodes_of_type(g, vocab.FUND_PORTFOLIO)


def constituent_edges(g: DataFrame) -> DataFrame:
    """(batch, node, target) for hasConstituent edges leaving a portfolio."""
    return edges(g, vocab.HAS_CONSTITUENT).join(portfolios(g), ["batch", "node"], "left_semi")


def portfolio_tags(g: DataFrame) -> DataFrame:
    """(batch, node, value): a portfolio's smallest literal tag, null when it has none."""
    return required_property(g, portfolios(g), vocab.HAS_TAG, literal_only=True)


def tag_offenders(g: DataFrame) -> DataFrame:
    """(batch, node) of portfolios with constituents but no literal tag; each fails its batch."""
    holders = constituent_edges(g).select("batch", "node").distinct()
    return required_property(g, holders, vocab.HAS_TAG).filter(F.col("value").isNull()).select("batch", "node")


def portfolio_nodes(g: DataFrame) -> DataFrame:
    """Per (batch, node) typed FundPortfolio: its smallest literal tag and whether it holds constituents.

    One scan of the three predicates involved and one aggregation on
    (batch, s); a portfolio with very many constituents is reduced on the
    map side before the shuffle.
    """
    is_type = (F.col("p") == vocab.RDF_TYPE) & (F.col("o") == vocab.FUND_PORTFOLIO) & (F.col("o_kind") == "iri")
    return (
        g.filter(F.col("p").isin(vocab.RDF_TYPE, vocab.HAS_CONSTITUENT, vocab.HAS_TAG))
        .groupBy("batch", F.col("s").alias("node"))
        .agg(
            F.max(is_type).alias("is_portfolio"),
            F.min(F.when((F.col("p") == vocab.HAS_TAG) & (F.col("o_kind") == "literal"), F.col("o"))).alias("label"),
            F.max(F.col("p") == vocab.HAS_CONSTITUENT).alias("holds"),
        )
        .filter(F.col("is_portfolio"))
        .drop("is_portfolio")
    )


def portfolio_positions(g: DataFrame) -> DataFrame:
    """One nested row per (batch, portfolio, constituent).

    Portfolio = (id, FundPortfolio, smallest literal tag); Position = (id,
    hasConstituent) -- the predicate, not the position's class.  A batch with
    any portfolio that has constituents but no tag gives no rows at all.
    """
    nodes = portfolio_nodes(g)
    failed = nodes.filter(F.col("holds") & F.col("label").isNull()).select("batch").distinct()
    pairs = edges(g, vocab.HAS_CONSTITUENT).join(nodes.select("batch", "node", "label"), ["batch", "node"])
    return pairs.join(failed, "batch", "left_anti").select(
        "batch",
        F.struct(
            F.col("node").alias("id"), F.lit(vocab.FUND_PORTFOLIO).alias("type"), F.col("label").alias("label")
        ).alias("Portfolio"),
        F.struct(F.col("target").alias("id"), F.lit(vocab.HAS_CONSTITUENT).alias("type")).alias("Position"),
    )


def nested_select(positions: DataFrame) -> DataFrame:
    """batch, portfolio_id, position_id projected out of the nested rows."""
    return positions.select(
        "batch", F.col("Portfolio.id").alias("portfolio_id"), F.col("Position.id").alias("position_id")
    )


def nest_entities(g: DataFrame) -> DataFrame:
    """(batch, Entity(id, type, label)) for every node with an IRI rdf:type."""
    typed = (
        g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o_kind") == "iri"))
        .groupBy("batch", "s").agg(F.min("o").alias("type"))
    )
    tags = (
        g.filter((F.col("p") == vocab.HAS_TAG) & (F.col("o_kind") == "literal"))
        .groupBy("batch", "s").agg(F.min("o").alias("label"))
    )
    return typed.join(tags, ["batch", "s"], "left").select(
        "batch", F.struct(F.col("s").alias("id"), "type", "label").alias("Entity")
    )


def _position_ids(positions: DataFrame) -> DataFrame:
    return positions.select("batch", F.col("Position.id").alias("position")).distinct()


def price_lists(g: DataFrame, nodes: DataFrame, link: str = vocab.HAS_PRICE) -> DataFrame:
    """(batch, node, prices): the price objects of the given (batch, node) rows as sorted arrays.

    A price is (type, id, amount, currency): smallest rdf:type, the price
    node, its smallest hasAmount read as decimal and smallest hasCurrency.
    Sorted by type, then id.  Only the given nodes (valuations) are grouped,
    so an instrument's growing price history is never gathered into one row.
    """
    attrs = node_attributes(g, type=vocab.RDF_TYPE, amount=vocab.HAS_AMOUNT, currency=vocab.HAS_CURRENCY)
    linked = edges(g, link, "node", "price").join(nodes.select("batch", "node").distinct(), ["batch", "node"], "left_semi")
    price = F.struct(
        F.col("type.o").alias("type"), F.col("price").alias("id"),
        as_decimal(F.col("amount")).alias("amount"), F.col("currency.o").alias("currency"),
    )
    return (
        linked.join(attrs.withColumnRenamed("s", "price"), ["batch", "price"], "left")
        .groupBy("batch", "node")
        .agg(F.array_sort(F.collect_list(price)).alias("prices"))
    )


HELD_TYPE = (
    "struct<id:string,type:string,navDateTime:timestamp,shares:decimal(20,6),method:string,"
    "prices:array<struct<type:string,id:string,amount:decimal(20,6),currency:string>>>"
)


def held_positions(g: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """portfolio_positions rows, one per held valuation, with a HeldPosition struct.

    HeldPosition is null for positions without a valuation.
    """
    positions = portfolio_positions(g) if positions is None else positions
    vals = edges(g, vocab.HAS_POSITION_VALUATION, "position", "valuation")
    attrs = node_attributes(
        g, type=vocab.RDF_TYPE, nav=vocab.HAS_NAV_DATETIME,
        shares=vocab.INDICATES_NUMBER_OF_SHARES, method=vocab.HAS_PRICE_DETERMINATION_METHOD,
    ).withColumnRenamed("s", "valuation")
    prices = price_lists(g, vals.select("batch", F.col("valuation").alias("node"))).withColumnRenamed("node", "valuation")
    held = (
        vals.join(attrs, ["batch", "valuation"], "left")
        .join(prices, ["batch", "valuation"], "left")
        .select(
            "batch", "position",
            F.struct(
                F.col("valuation").alias("id"), F.col("type.o").alias("type"),
                as_instant(F.col("nav")).alias("navDateTime"), as_decimal(F.col("shares")).alias("shares"),
                as_string(F.col("method")).alias("method"),
                F.coalesce("prices", F.array().cast(
                    "array<struct<type:string,id:string,amount:decimal(20,6),currency:string>>")).alias("prices"),
            ).alias("HeldPosition"),
        )
    )
    return (
        positions.withColumn("_held_key", F.col("Position.id"))
        .join(held.withColumnRenamed("position", "_held_key"), ["batch", "_held_key"], "left")
        .select("batch", "Portfolio", "Position", "HeldPosition")
    )


def position_valuations_flat(held: DataFrame) -> DataFrame:
    """One row per price of each held valuation (one row with null price fields if none)."""
    return held.filter(F.col("HeldPosition").isNotNull()).select(
        "batch",
        F.col("Portfolio.id").alias("portfolio_id"), F.col("Position.id").alias("position_id"),
        F.col("HeldPosition.id").alias("valuation_id"), F.col("HeldPosition.navDateTime").alias("nav_time"),
        F.col("HeldPosition.shares").alias("shares"), F.col("HeldPosition.method").alias("method"),
        F.explode_outer("HeldPosition.prices").alias("price"),
    ).select(
        "batch", "portfolio_id", "position_id", "valuation_id", "nav_time", "shares", "method",
        F.col("price.type").alias("price_type"), F.col("price.id").alias("price_id"),
        F.col("price.amount").alias("amount"), F.col("price.currency").alias("currency"),
    )


def latest_position_valuation(flat: DataFrame) -> DataFrame:
    """Per (portfolio_id, position_id) the valuation with the latest NAV time.

    Ties go to the greatest valuation_id, then the greatest batch.  base_value
    is the amount of its MarketValueBaseCurrency price (smallest price_id).
    Computed with max over structs: partial aggregation, no window sort.
    """
    per_valuation = (
        flat.filter(F.col("nav_time").isNotNull())
        .groupBy("portfolio_id", "position_id", "batch", "valuation_id")
        .agg(
            F.first("nav_time").alias("nav_time"), F.first("shares").alias("shares"),
            F.min(F.when(F.col("price_type") == vocab.MARKET_VALUE_BASE,
                         F.struct("price_id", "amount"))).alias("base"),
        )
    )
    best = per_valuation.groupBy("portfolio_id", "position_id").agg(
        F.max(F.struct("nav_time", "valuation_id", "batch", "shares", "base")).alias("v")
    )
    return best.select(
        "portfolio_id", "position_id", F.col("v.batch").alias("batch"), F.col("v.valuation_id").alias("valuation_id"),
        F.col("v.nav_time").alias("nav_time"), F.col("v.shares").alias("shares"),
        F.col("v.base.amount").alias("base_value"),
    )


def asset_attributes(g: DataFrame) -> DataFrame:
    """(batch, asset) with the short name, issuer, country, identifiers, classes and ratings that its triples state.

    A text is null and an array empty where nothing is stated.
    """
    links = (
        g.filter(F.col("p").isin(vocab.HAS_SHORT_NAME, vocab.IS_ISSUED_BY, vocab.HAS_COUNTRY_OF_RISK,
                                 vocab.IS_IDENTIFIED_BY, vocab.IS_CLASSIFIED_BY, vocab.HAS_RATING_SCORE))
        .select("batch", F.col("s").alias("asset"), "p", F.col("o").alias("target"))
    )
    tags = (
        g.filter((F.col("p") == vocab.HAS_TAG) & (F.col("o_kind") == "literal"))
        .select("batch", F.col("s").alias("target"), F.col("o").alias("tag"))
    )
    tagged = links.join(tags, ["batch", "target"], "left")
    return tagged.groupBy("batch", "asset").agg(
        F.min(F.when(F.col("p") == vocab.HAS_SHORT_NAME, F.col("tag"))).alias("short_name"),
        F.min(F.when(F.col("p") == vocab.IS_ISSUED_BY, F.col("target"))).alias("issuer"),
        F.min(F.when(F.col("p") == vocab.HAS_COUNTRY_OF_RISK, F.col("target"))).alias("country"),
        F.sort_array(F.collect_set(F.when(F.col("p") == vocab.IS_IDENTIFIED_BY, F.col("tag")))).alias("identifiers"),
        F.sort_array(F.collect_set(F.when(F.col("p") == vocab.IS_CLASSIFIED_BY, F.col("target")))).alias("classifications"),
        F.sort_array(F.collect_set(F.when(F.col("p") == vocab.HAS_RATING_SCORE, F.col("tag")))).alias("ratings"),
    )


def position_assets(g: DataFrame, positions: DataFrame) -> DataFrame:
    """The instrument each position owns, with names, issuer, country, identifiers, classes and ratings."""
    owned = (
        edges(g, vocab.HAS_OWNED_ASSET, "position", "asset")
        .join(_position_ids(positions), ["batch", "position"], "left_semi")
        .groupBy("batch", "position").agg(F.min("asset").alias("asset"))
    )
    empty = F.array().cast("array<string>")
    return owned.join(asset_attributes(g), ["batch", "asset"], "left").select(
        "batch", "position", "asset", "short_name", "issuer", "country",
        F.coalesce("identifiers", empty).alias("identifiers"),
        F.coalesce("classifications", empty).alias("classifications"),
        F.coalesce("ratings", empty).alias("ratings"),
    )


ATTRIBUTES = ["short_name", "issuer", "country", "identifiers", "classifications", "ratings"]


def instrument_master(g: DataFrame, docs: DataFrame) -> DataFrame:
    """One record per owned instrument: of each attribute the value that the latest batch stating it gives.

    docs: (batch, as_of).  Batches are in the order of their greatest as_of,
    then of their names.  disputed names the attributes for which batches
    state different values, batches counts those that state any.  All
    attributes come from one aggregation that combines before the shuffle.
    """
    owned = g.filter((F.col("p") == vocab.HAS_OWNED_ASSET) & (F.col("o_kind") == "iri")).select(F.col("o").alias("asset")).distinct()
    delivered = docs.groupBy("batch").agg(F.max("as_of").alias("as_of"))
    stated = asset_attributes(g).join(owned, "asset", "left_semi").join(delivered, "batch")
    values = {a: F.when(F.size(a) > 0, F.col(a)) if a in ATTRIBUTES[3:] else F.col(a) for a in ATTRIBUTES}
    seen = stated.groupBy("asset").agg(
        *(F.max(F.when(v.isNotNull(), F.struct("as_of", "batch", v.alias("value")))).alias(a) for a, v in values.items()),
        *((F.min(v) != F.max(v)).alias(f"{a}_differs") for a, v in values.items()),
        F.count(F.when(reduce(or_, (v.isNotNull() for v in values.values())), 1)).alias("batches"))
    disputed = F.array_sort(F.array_compact(F.array(*(F.when(F.col(f"{a}_differs"), F.lit(a)) for a in ATTRIBUTES))))
    return owned.join(seen, "asset", "left").select(
        F.col("asset").alias("instrument"), *(F.col(a)["value"].alias(a) for a in ATTRIBUTES),
        F.coalesce(disputed, F.array().cast("array<string>")).alias("disputed"), F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"))


def cost_valuations(g: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per (batch, position, cost valuation, acquisition price)."""
    costs = edges(g, vocab.HAS_COST_VALUATION, "position", "cost_valuation").join(
        _position_ids(positions), ["batch", "position"], "left_semi")
    prices = edges(g, vocab.HAS_ACQUISITION_PRICE, "cost_valuation", "price_id")
    attrs = node_attributes(g, nav=vocab.HAS_NAV_DATETIME, amount=vocab.HAS_AMOUNT,
                            currency=vocab.HAS_CURRENCY, type=vocab.RDF_TYPE)
    nav = attrs.select("batch", F.col("s").alias("cost_valuation"), as_instant(F.col("nav")).alias("nav_time"))
    price_attrs = attrs.select(
        "batch", F.col("s").alias("price_id"), F.col("type.o").alias("price_type"),
        as_decimal(F.col("amount")).alias("amount"), F.col("currency.o").alias("currency"),
    )
    return (
        costs.join(prices, ["batch", "cost_valuation"])
        .join(nav, ["batch", "cost_valuation"], "left")
        .join(price_attrs, ["batch", "price_id"], "left")
        .select("batch", "position", "cost_valuation", "nav_time", "price_id", "price_type", "amount", "currency")
    )


def valuation_changes(g: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per (batch, position, valuation change) with NAV time, share change and base change."""
    changes = edges(g, vocab.HAS_POSITION_VALUATION_CHANGE, "position", "change").join(
        _position_ids(positions), ["batch", "position"], "left_semi")
    attrs = node_attributes(g, nav=vocab.HAS_NAV_DATETIME, shares=vocab.INDICATES_NUMBER_OF_SHARES)
    base_prices = (
        edges(g, vocab.HAS_PRICE, "change", "price")
        .join(g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o") == vocab.MARKET_VALUE_BASE))
              .select("batch", F.col("s").alias("price")), ["batch", "price"], "left_semi")
        .join(g.filter(F.col("p") == vocab.HAS_AMOUNT)
              .select("batch", F.col("s").alias("price"), "o", "datatype"), ["batch", "price"])
        .groupBy("batch", "change")
        .agg(F.min(F.struct("o", "datatype")).alias("amount"))
    )
    return (
        changes.join(attrs.withColumnRenamed("s", "change"), ["batch", "change"], "left")
        .join(base_prices, ["batch", "change"], "left")
        .select(
            "batch", "position", "change", as_instant(F.col("nav")).alias("nav_time"),
            as_decimal(F.col("shares")).alias("share_change"), as_decimal(F.col("amount")).alias("base_change"),
        )
    )


def instrument_closing_prices(g: DataFrame) -> DataFrame:
    """Closing-price series per instrument over all batches, with the number of stating batches."""
    closing = g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o") == vocab.OFFICIAL_CLOSING_PRICE)).select(
        "batch", F.col("s").alias("price"))
    links = edges(g, vocab.HAS_PRICE, "instrument", "price").join(closing, ["batch", "price"], "left_semi")
    attrs = node_attributes(g, amount=vocab.HAS_AMOUNT, currency=vocab.HAS_CURRENCY,
                            version=vocab.HAS_TEMPORAL_VERSION).withColumnRenamed("s", "price")
    observed = (
        g.filter(F.col("p") == vocab.HAS_OBSERVED_DATETIME)
        .select("batch", F.col("s").alias("price"), F.struct("o", "datatype").alias("obs"))
    )
    rows = (
        links.join(attrs, ["batch", "price"], "left")
        .join(observed, ["batch", "price"], "left")
        .select(
            "batch", "instrument",
            as_instant(F.col("obs")).alias("observed_at"),
            F.col("currency.o").alias("currency"),
            as_decimal(F.col("amount")).alias("amount"),
            F.col("version.o").try_cast("int").alias("version"),
        )
    )
    return rows.groupBy("instrument", "observed_at", "currency", "amount", "version").agg(
        F.count_distinct("batch").alias("sources"))


def positions_in_many_portfolios(positions: DataFrame) -> DataFrame:
    """(batch, position, portfolios) for positions held by two or more portfolios of a batch."""
    return (
        positions.select("batch", F.col("Position.id").alias("position"), F.col("Portfolio.id").alias("portfolio"))
        .groupBy("batch", "position")
        .agg(F.sort_array(F.collect_set("portfolio")).alias("portfolios"))
        .filter(F.size("portfolios") >= 2)
    )


def portfolio_position_counts(g: DataFrame) -> DataFrame:
    """Per (batch, portfolio): label, distinct constituents and how many of them are described."""
    ports = portfolios(g)
    subjects = g.select("batch", F.col("s").alias("target")).distinct()
    cons = edges(g, vocab.HAS_CONSTITUENT).join(ports, ["batch", "node"], "left_semi")
    described = cons.join(subjects, ["batch", "target"], "left_semi").groupBy("batch", "node").agg(
        F.count(F.lit(1)).alias("described"))
    counts = cons.groupBy("batch", "node").agg(F.count(F.lit(1)).alias("positions"))
    tags = required_property(g, ports, vocab.HAS_TAG)
    return (
        tags.join(counts, ["batch", "node"], "left").join(described, ["batch", "node"], "left")
        .select("batch", F.col("node").alias("portfolio"), F.col("value").alias("label"),
                F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
                F.coalesce("described", F.lit(0)).cast("bigint").alias("described"))
    )


def valuation_coverage(g: DataFrame, positions: DataFrame) -> DataFrame:
    """Per batch: how many flattened positions have a valuation, a priced valuation and a described asset.

    A completeness report for a delivered batch: positions counts distinct
    (portfolio, position) rows; valued those with at least one
    hasPositionValuation; priced those with a valuation that has a price;
    with_asset those with an owned asset; described_asset those whose owned
    asset is the subject of some triple in the batch.
    """
    pos = positions.select("batch", F.col("Portfolio.id").alias("portfolio"), F.col("Position.id").alias("position")).distinct()
    vals = edges(g, vocab.HAS_POSITION_VALUATION, "position", "valuation")
    priced_vals = vals.join(edges(g, vocab.HAS_PRICE, "valuation", "price").select("batch", "valuation").distinct(),
                            ["batch", "valuation"], "left_semi")
    owned = edges(g, vocab.HAS_OWNED_ASSET, "position", "asset")
    subjects = g.select("batch", F.col("s").alias("asset")).distinct()
    flags = (
        pos.join(vals.select("batch", "position").distinct().withColumn("valued", F.lit(1)), ["batch", "position"], "left")
        .join(priced_vals.select("batch", "position").distinct().withColumn("priced", F.lit(1)), ["batch", "position"], "left")
        .join(owned.select("batch", "position").distinct().withColumn("with_asset", F.lit(1)), ["batch", "position"], "left")
        .join(owned.join(subjects, ["batch", "asset"], "left_semi").select("batch", "position").distinct()
              .withColumn("described_asset", F.lit(1)), ["batch", "position"], "left")
    )
    return flags.groupBy("batch").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count("valued").alias("valued"),
        F.count("priced").alias("priced"),
        F.count("with_asset").alias("with_asset"),
        F.count("described_asset").alias("described_asset"),
    )


def position_valuation_history(flat: DataFrame) -> DataFrame:
    """Per position, its valuations across batches in NAV-time order with the change from the previous one.

    A valuation delivered in several batches counts once, from the greatest
    batch (the latest restatement by name).  The window runs per
    (portfolio, position): one position's valuations, never a whole batch.
    """
    per_valuation = (
        flat.filter(F.col("nav_time").isNotNull())
        .groupBy("portfolio_id", "position_id", "valuation_id")
        .agg(F.max(F.struct("batch", "nav_time", "shares")).alias("v"))
    )
    rows = per_valuation.select(
        "portfolio_id", "position_id", "valuation_id", F.col("v.batch").alias("batch"),
        F.col("v.nav_time").alias("nav_time"), F.col("v.shares").alias("shares"),
    )
    base = (
        flat.filter((F.col("price_type") == vocab.MARKET_VALUE_BASE) & F.col("nav_time").isNotNull())
        .groupBy("portfolio_id", "position_id", "valuation_id", "batch")
        .agg(F.min_by("amount", "price_id").alias("base_value"))
    )
    rows = rows.join(base, ["portfolio_id", "position_id", "valuation_id", "batch"], "left")
    order = Window.partitionBy("portfolio_id", "position_id").orderBy("nav_time", "valuation_id")
    return rows.select(
        "portfolio_id", "position_id", "valuation_id", "batch", "nav_time", "shares", "base_value",
        (F.col("shares") - F.lag("shares").over(order)).alias("share_change"),
        (F.col("base_value") - F.lag("base_value").over(order)).alias("base_change"),
    )


_FEED = r"^(?:landing/jsonld/)?([^/]*)"
_DAY_IN_NAME = r"^landing/jsonld/[^/]+/(\d{4}-\d{2}-\d{2})/"


def batch_changes(positions: DataFrame, flat: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """Per custodian feed and business day, positions added, removed or revalued since the previous day.

    A batch belongs to the feed in its name (landing/jsonld/<feed>/...) and to
    the latest as_of day of its documents in docs (batch, as_of); the date in
    its name counts only where there is none.  A day's state is the union of
    its batches: each (portfolio, position) with the shares of its latest
    valuation that day.  'revalued' means present on both days with
    different shares.
    """
    def dated(df: DataFrame) -> DataFrame:
        day = F.regexp_extract("batch", _DAY_IN_NAME, 1).try_cast("date")
        if docs is not None:
            df = df.join(docs.groupBy("batch").agg(F.max(utc_date("as_of")).alias("_as_of")), "batch", "left")
            day = F.coalesce("_as_of", day)
        return df.withColumns({"feed": F.regexp_extract("batch", _FEED, 1), "day": day}).filter(F.col("day").isNotNull())

    held = dated(nested_select(positions)).select("feed", "day", "portfolio_id", "position_id").distinct()
    shares = (
        dated(flat.filter(F.col("nav_time").isNotNull()))
        .groupBy("feed", "day", "portfolio_id", "position_id")
        .agg(F.max(F.struct("nav_time", "valuation_id", "batch", "shares")).alias("v"))
        .select("feed", "day", "portfolio_id", "position_id", F.col("v.shares").alias("shares"))
    )
    state = held.join(shares, ["feed", "day", "portfolio_id", "position_id"], "left")
    days = state.select("feed", "day").distinct()
    prev = (
        days.alias("d").join(days.alias("e"), (F.col("d.feed") == F.col("e.feed")) & (F.col("e.day") < F.col("d.day")))
        .groupBy(F.col("d.feed").alias("feed"), F.col("d.day").alias("day"))
        .agg(F.max("e.day").alias("prev_day"))
    )
    key = ["feed", "day", "prev_day", "portfolio_id", "position_id"]
    cur = state.join(prev, ["feed", "day"])
    old = state.withColumnRenamed("day", "prev_day").join(prev, ["feed", "prev_day"]).withColumnRenamed(
        "shares", "prev_shares")
    added = cur.join(old.select(*key), key, "left_anti").select(
        *key, F.lit("added").alias("change"), "shares", F.lit(None).cast("decimal(20,6)").alias("prev_shares"))
    removed = old.join(cur.select(*key), key, "left_anti").select(
        *key, F.lit("removed").alias("change"), F.lit(None).cast("decimal(20,6)").alias("shares"), "prev_shares")
    revalued = cur.join(old, key).filter(~F.col("shares").eqNullSafe(F.col("prev_shares"))).select(
        *key, F.lit("revalued").alias("change"), "shares", "prev_shares")
    return added.unionByName(removed).unionByName(revalued).select(
        "feed", "day", "prev_day", "change", F.col("portfolio_id").alias("portfolio"),
        F.col("position_id").alias("position"), "shares", "prev_shares")
