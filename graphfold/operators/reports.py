"""Reports over landed documents, quotes and the fund register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.operators.holdings import portfolio_positions, portfolios
from graphfold.sources.jsonld import explode_triples, parse_documents


def late_documents(docs: DataFrame, hours: float = 72.0) -> DataFrame:
    """Distinct documents that landed more than `hours` after their business date."""
    delay = (F.unix_micros("received_at") - F.unix_micros("as_of")) / 3.6e9
    return (
        docs.select("doc_id", "batch", "path", "as_of", "received_at")
        .dropDuplicates(["doc_id"])
        .withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > hours)
    )


def batch_profile(docs: DataFrame, g: DataFrame | None = None) -> DataFrame:
    """Per batch: documents, bytes, unreadable documents, triples, portfolios, positions, arrival span.

    Repeated deliveries of a document count once.  Bodies are measured and
    parsed where they are read; only small per-document facts are shuffled.
    g, when given, is the batches' parsed graph (stored once elsewhere).
    """
    parsed = parse_documents(
        docs.select("doc_id", "batch", "body", "received_at").withColumn("bytes", F.octet_length("body"))
    )
    per_doc = parsed.drop("triples").groupBy("batch", "doc_id").agg(
        F.first("status").alias("status"), F.first("bytes").alias("bytes"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    )
    per_batch = per_doc.groupBy("batch").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("unreadable"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    if g is None:
        g = explode_triples(parsed.filter(F.col("status") == "ok"), "batch").distinct()
    triples = g.groupBy("batch").agg(F.count(F.lit(1)).alias("triples"))
    ports = portfolios(g).groupBy("batch").agg(F.count(F.lit(1)).alias("portfolios"))
    positions = portfolio_positions(g).groupBy("batch").agg(F.count(F.lit(1)).alias("positions"))
    zero = F.lit(0).cast("bigint")
    return (
        per_batch.join(triples, "batch", "left").join(ports, "batch", "left")
        .join(positions, "batch", "left")
        .select(
            "batch", "documents", "bytes", "unreadable",
            F.coalesce("triples", zero).alias("triples"), F.coalesce("portfolios", zero).alias("portfolios"),
            F.coalesce("positions", zero).alias("positions"), "first_received", "last_received",
        )
    )


def register_reconcile(register: DataFrame, g: DataFrame) -> DataFrame:
    """Portfolio IRIs in the register (exact FundPortfolio class) or the graphs.

    in_register, in_graph and the number of batches typing the IRI as a
    FundPortfolio node.  The graph side is portfolio_positions ids plus all
    FundPortfolio nodes.
    """
    in_reg = (
        register.filter(F.col("class_iri") == vocab.FUND_PORTFOLIO)
        .select(F.col("portfolio_iri")).distinct().withColumn("in_register", F.lit(True))
    )
    typed = portfolios(g).groupBy(F.col("node").alias("portfolio_iri")).agg(
        F.count_distinct("batch").alias("batches"))
    held = portfolio_positions(g).select(F.col("Portfolio.id").alias("portfolio_iri")).distinct()
    in_graph = typed.select("portfolio_iri").unionByName(held).distinct().withColumn("in_graph", F.lit(True))
    everything = in_reg.select("portfolio_iri").unionByName(in_graph.select("portfolio_iri")).distinct()
    return (
        everything.join(in_reg, "portfolio_iri", "left").join(in_graph, "portfolio_iri", "left")
        .join(typed, "portfolio_iri", "left")
        .select(
            "portfolio_iri", F.coalesce("in_register", F.lit(False)).alias("in_register"),
            F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
            F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        )
    )


def price_latest_version(quotes: DataFrame) -> DataFrame:
    """Per price point, the quote with the greatest version (null lowest), ties by greatest quote_id."""
    point = ["instrument", "price_class", "currency", "observed_at"]
    once = quotes.select("quote_id", *point, "version", "amount").distinct()
    rank = F.coalesce(F.col("version"), F.lit(-1))
    return once.groupBy(*point).agg(
        F.max(F.struct(rank.alias("r"), "quote_id", "version", "amount")).alias("v"),
        F.count_distinct("quote_id").alias("quotes"),
    ).select(*point, F.col("v.quote_id").alias("quote_id"), F.col("v.version").alias("version"),
             F.col("v.amount").alias("amount"), "quotes")
