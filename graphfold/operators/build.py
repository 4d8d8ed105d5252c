"""Turn tabular rows into triples, and stamp audit columns on frames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.functions.terms import utc_text
from graphfold.operators.match import TRIPLE, distinct_triples



def _null() -> Column:
    return F.lit(None).cast("string")


def _triple(s: Column, p: str | Column, o: Column, kind: str, datatype: str | None = None) -> Column:
    return F.struct(
        s.alias("s"), (F.lit(p) if isinstance(p, str) else p).alias("p"), o.alias("o"),
        F.lit(kind).alias("o_kind"), (F.lit(datatype) if datatype else _null()).alias("datatype"),
        _null().alias("lang"),
    )


def _emit(rows: DataFrame, batch: str, triples: list[Column]) -> DataFrame:
    """One row per non-null-object triple built from each input row, each distinct triple once."""
    arr = F.filter(F.array(*triples), lambda t: t["o"].isNotNull() & t["s"].isNotNull())
    found = distinct_triples(rows.select(F.inline_outer(arr)).filter(F.col("s").isNotNull()))
    return found.withColumn("batch", F.lit(batch)).select(*TRIPLE)  # a constant among the keys would cost a second shuffle


def entity_triples(register: DataFrame, batch: str = "register") -> DataFrame:
    """Type and tag triples of each register entity under its IRI.

    Input columns: portfolio_iri, class_iri, tag, alt_tag.  Tags are plain
    literals with text unchanged; null objects give no triple.
    """
    s = F.col("portfolio_iri")
    return _emit(register, batch, [
        _triple(s, vocab.RDF_TYPE, F.col("class_iri"), "iri"),
        _triple(s, vocab.HAS_TAG, F.col("tag"), "literal"),
        _triple(s, vocab.HAS_TAG, F.col("alt_tag"), "literal"),
    ])


def price_node(quote_id: Column, as_blank: Column, namespace: str = vocab.PRICE_NAMESPACE) -> Column:
    """'_:q<quote_id>' for blank price nodes, else namespace + quote_id.

    Ids come from the quote key, so a retried task mints the same nodes.
    """
    return F.when(as_blank, F.concat(F.lit("_:q"), quote_id.cast("string"))).otherwise(
        F.concat(F.lit(namespace), quote_id.cast("string")))


def price_triples(quotes: DataFrame, batch: str = "prices", namespace: str = vocab.PRICE_NAMESPACE) -> DataFrame:
    """Three to six triples per price quote: type, version, observation times, amount, currency.

    A version of 0 is kept; only nulls are skipped.  Times are written as
    fixed-width UTC text, amounts as plain text with six decimals.
    """
    node = price_node(F.col("quote_id"), F.col("as_blank"), namespace)
    triples = [
        _triple(node, vocab.RDF_TYPE, F.col("price_class"), "iri"),
        _triple(node, vocab.HAS_TEMPORAL_VERSION, F.col("version").cast("string"), "literal", vocab.XSD_INTEGER),
        _triple(node, vocab.HAS_OBSERVED_DATETIME, utc_text("observed_at"), "literal", vocab.XSD_DATETIME),
        _triple(node, vocab.HAS_OBSERVED_DATETIME, utc_text("observed_alt"), "literal", vocab.XSD_DATETIME),
        _triple(node, vocab.HAS_AMOUNT, F.col("amount").cast("decimal(20,6)").cast("string"), "literal", vocab.XSD_DECIMAL),
        _triple(node, vocab.HAS_CURRENCY, F.col("currency"), "iri"),
    ]
    return _emit(quotes, batch, triples)


def audit_columns(df: DataFrame, loadtime: datetime, params: str, args: str, libs: str) -> DataFrame:
    """Stamp every row with _loadtime, _params, _args and _libs, given once per run."""
    return df.withColumns({
        "_loadtime": F.lit(loadtime).cast("timestamp"),
        "_params": F.lit(params).cast("string"),
        "_args": F.lit(args).cast("string"),
        "_libs": F.lit(libs).cast("string"),
    })
