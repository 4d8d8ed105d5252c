"""Pattern matching and one-step traversal over the triple table.

The triple table has columns batch, s, p, o, o_kind, datatype, lang.  Every
join and grouping below keys on (batch, node), so batches never mix and a
join never keys on a predicate alone, which would put a third of the graph in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold import vocab

TRIPLE = list(vocab.TRIPLE_COLUMNS)


@dataclass(frozen=True)
class Term:
    """An RDF object term: its text, kind ('iri', 'bnode', 'literal'), datatype and language."""

    value: str
    kind: str = "iri"
    datatype: str | None = None
    lang: str | None = None


def triple_match(g: DataFrame, s: str | None = None, p: str | None = None, o: Term | None = None) -> DataFrame:
    """Triples equal to every bound position; None is a wildcard.

    A bound object also fixes kind, datatype and language, compared
    null-safely, so a literal never matches an IRI with the same text.
    Comparisons are exact (case, white space and trailing slashes count).
    """
    cond = F.lit(True)
    if s is not None:
        cond = cond & (F.col("s") == F.lit(s))
    if p is not None:
        cond = cond & (F.col("p") == F.lit(p))
    if o is not None:
        cond = (
            cond & (F.col("o") == F.lit(o.value)) & (F.col("o_kind") == F.lit(o.kind))
            & F.col("datatype").eqNullSafe(F.lit(o.datatype).cast("string"))
            & F.col("lang").eqNullSafe(F.lit(o.lang).cast("string"))
        )
    return g.filter(cond)


def nodes_of_type(g: DataFrame, cls: str) -> DataFrame:
    """(batch, node) for every node typed exactly cls by an IRI object."""
    return (
        g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o") == cls) & (F.col("o_kind") == "iri"))
        .select("batch", F.col("s").alias("node"))
        .distinct()
    )


def edges(g: DataFrame, predicate: str, source: str = "node", target: str = "target", to_nodes: bool = False) -> DataFrame:
    """(batch, source, target) for every triple of one predicate, each pair once; with to_nodes, literals are no targets."""
    wanted = F.col("p") == predicate
    return (
        g.filter(wanted & (F.col("o_kind") != "literal") if to_nodes else wanted)
        .select("batch", F.col("s").alias(source), F.col("o").alias(target))
        .distinct()
    )


def follow_edge(g: DataFrame, nodes: DataFrame, predicate: str) -> DataFrame:
    """(batch, node, target) for each edge of predicate from one of the nodes to a node of the same batch."""
    return edges(g, predicate, to_nodes=True).join(nodes.select("batch", "node").distinct(), ["batch", "node"], "left_semi")


def describe_nodes(g: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every triple whose (batch, s) is one of the given (batch, node) pairs."""
    keys = nodes.select("batch", F.col("node").alias("s")).distinct()
    return g.join(keys, ["batch", "s"], "left_semi")


def required_property(g: DataFrame, nodes: DataFrame, predicate: str, literal_only: bool = True) -> DataFrame:
    """(batch, node, value): the smallest object of predicate, or null for an offender.

    With literal_only, objects that are IRIs or blank nodes do not count.
    """
    vals = g.filter(F.col("p") == predicate)
    if literal_only:
        vals = vals.filter(F.col("o_kind") == "literal")
    smallest = vals.groupBy("batch", F.col("s").alias("node")).agg(F.min("o").alias("value"))
    return nodes.select("batch", "node").distinct().join(smallest, ["batch", "node"], "left")


def optional_property(g: DataFrame, nodes: DataFrame, predicate: str) -> DataFrame:
    """(batch, node, value, values): smallest object or null, and all distinct objects sorted."""
    vals = (
        g.filter(F.col("p") == predicate)
        .groupBy("batch", F.col("s").alias("node"))
        .agg(F.min("o").alias("value"), F.sort_array(F.collect_set("o")).alias("values"))
    )
    return (
        nodes.select("batch", "node").distinct()
        .join(vals, ["batch", "node"], "left")
        .withColumn("values", F.coalesce("values", F.array().cast("array<string>")))
    )


def distinct_triples(g: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal), for tables of triples in which few repeat.

    Rows are shuffled before they are compared.  Comparing them where they
    are read would drop few, and hold a whole file split in memory.  With a
    number given, Spark leaves the partitions as they are; else it joins them
    by their compressed size, and triples take many times that in memory.
    """
    partitions = int(g.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return g.repartition(partitions, *g.columns).distinct()


def triple_union(*graphs: DataFrame) -> DataFrame:
    """Union of triple tables in which each distinct triple appears once (nulls equal)."""
    return distinct_triples(reduce(lambda a, b: a.unionByName(b), [x.select(*TRIPLE) for x in graphs]))


def node_attributes(g: DataFrame, **predicates: str) -> DataFrame:
    """One pass over g: per (batch, s), the smallest object of each named predicate.

    Each named column is a struct (o, o_kind, datatype, lang) or null.  All
    attributes are gathered in one aggregation, so one shuffle serves all.
    """
    wanted = list(set(predicates.values()))
    obj = F.struct("o", "o_kind", "datatype", "lang")
    return (
        g.filter(F.col("p").isin(wanted))
        .groupBy("batch", "s")
        .agg(*[F.min(F.when(F.col("p") == pred, obj)).alias(name) for name, pred in predicates.items()])
    )
