"""Multi-step traversal: fund-of-funds closure, look-through, subgraphs, components.

Each traversal is a breadth-first loop of joins on (batch, node).  Every
round joins the frontier with the edge table, removes pairs already found
with an anti-join and stops when the frontier is empty; the loop runs as
many rounds as the longest shortest path, not once per node.  The found set
is cut from its lineage every round (checkpoint), so plans stay small and a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.operators.holdings import portfolios
from graphfold.operators.match import edges
from graphfold.session import cut_lineage


def _reach(start: DataFrame, links: DataFrame, root: str = "root") -> DataFrame:
    """(batch, root, node, depth): nodes reachable from each root by one or more links.

    start: (batch, root); links: (batch, src, dst).  depth is the least
    number of links.  Cycles end the search; a root on a cycle reaches itself.
    Each round's new pairs are checkpointed once; the found set is the union
    of those checkpointed rounds.
    """
    frontier = cut_lineage(
        start.select("batch", root).distinct()
        .join(links.withColumnRenamed("src", root), ["batch", root])
        .select("batch", root, F.col("dst").alias("node"))
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    rounds = [frontier]
    found = frontier
    while not frontier.isEmpty():
        frontier = cut_lineage(
            frontier.join(links.withColumnRenamed("src", "node"), ["batch", "node"])
            .select("batch", root, F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth"))
            .dropDuplicates(["batch", root, "node"])
            .join(found.select("batch", root, "node"), ["batch", root, "node"], "left_anti")
        )
        rounds.append(frontier)
        found = found.unionByName(frontier)
    return found


def portfolio_links(g: DataFrame) -> DataFrame:
    """(batch, src, dst) hasConstituent edges between two portfolios of the same batch."""
    ports = portfolios(g)
    e = edges(g, vocab.HAS_CONSTITUENT, "src", "dst", to_nodes=True)
    return (
        e.join(ports.withColumnRenamed("node", "src"), ["batch", "src"], "left_semi")
        .join(ports.withColumnRenamed("node", "dst"), ["batch", "dst"], "left_semi")
    )


def fund_of_funds_closure(g: DataFrame) -> DataFrame:
    """(batch, portfolio, reached, depth) for every portfolio reachable through constituents."""
    links = cut_lineage(portfolio_links(g))
    reach = _reach(portfolios(g).withColumnRenamed("node", "root"), links)
    return reach.select("batch", F.col("root").alias("portfolio"), F.col("node").alias("reached"),
                        F.col("depth").cast("int").alias("depth"))


def look_through_positions(g: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """(batch, portfolio, position, via, depth): non-portfolio holdings, direct or through held funds."""
    closure = fund_of_funds_closure(g) if closure is None else closure
    ports = portfolios(g)
    scope = ports.select("batch", F.col("node").alias("portfolio"), F.col("node").alias("q"), F.lit(0).alias("depth")
                         ).unionByName(closure.select("batch", "portfolio", F.col("reached").alias("q"), "depth"))
    held = (
        edges(g, vocab.HAS_CONSTITUENT, "q", "position")
        .join(ports.withColumnRenamed("node", "position"), ["batch", "position"], "left_anti")
    )
    return (
        scope.join(held, ["batch", "q"])
        .groupBy("batch", "portfolio", "position")
        .agg(F.min(F.struct("q", "depth")).alias("v"))
        .select("batch", "portfolio", "position", F.col("v.q").alias("via"), F.col("v.depth").cast("int").alias("depth"))
    )


def portfolio_subgraph(g: DataFrame) -> DataFrame:
    """Every triple reachable from each portfolio by following node links, to any depth."""
    links = cut_lineage(
        g.filter(F.col("o_kind").isin("iri", "bnode"))
        .select("batch", F.col("s").alias("src"), F.col("o").alias("dst")).distinct()
    )
    ports = portfolios(g).withColumnRenamed("node", "root")
    reach = _reach(ports, links).select("batch", "root", "node")
    nodes = ports.select("batch", "root", F.col("root").alias("node")).unionByName(reach).distinct()
    return (
        nodes.join(g.withColumnRenamed("s", "node"), ["batch", "node"])
        .select(F.col("root").alias("portfolio"), "batch", F.col("node").alias("s"), "p", "o", "o_kind", "datatype", "lang")
    )


def graph_components(g: DataFrame) -> DataFrame:
    """(batch, node, component, size): connected components of each batch's node graph.

    Nodes are subjects and IRI or blank objects, except rdf:type objects.
    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label; labels only decrease, and
    the jump halves long chains, so the rounds grow with the logarithm of
    the diameter rather than the diameter.  component is the smallest node of
    the component, size its node count.  The rounds work on numbers that
    stand for the nodes, whose names are long and would be shuffled each time.
    """
    g = g.where("batch is not null")
    link = g.filter(F.col("o_kind").isin("iri", "bnode") & (F.col("p") != vocab.RDF_TYPE)).select(
        "batch", F.col("s").alias("a"), F.col("o").alias("b"))
    names = g.select("batch", F.col("s").alias("node")).unionByName(link.select("batch", F.col("b").alias("node"))).distinct()
    names = cut_lineage(names.withColumn("id", F.monotonically_increasing_id()))
    link = (
        link.filter(F.col("a") != F.col("b"))
        .join(names.select("batch", F.col("node").alias("a"), F.col("id").alias("from")), ["batch", "a"])
        .join(names.select("batch", F.col("node").alias("b"), F.col("id").alias("to")), ["batch", "b"])
        .select(F.explode(F.array(F.struct("from", "to"), F.struct(F.col("to").alias("from"), F.col("from").alias("to")))).alias("l"))
    )
    links = cut_lineage(link.select("l.from", "l.to").distinct())
    labels = names.select("id", F.col("id").alias("component"))
    while True:
        offers = links.join(labels.withColumnRenamed("id", "from"), "from").groupBy(F.col("to").alias("id")).agg(F.min("component").alias("offer"))
        spread_once = labels.join(offers, "id", "left").select(
            "id", F.col("component").alias("before"), F.least("component", "offer").alias("component"))
        target = spread_once.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        updated = cut_lineage(spread_once.join(target, "component").select("id", F.col("jump").alias("component"), "before"))
        labels = updated.select("id", "component")
        # The flag is read from the stored round, not recomputed with a join.
        if updated.filter(F.col("component") != F.col("before")).isEmpty():
            break
    named = names.join(labels, "id").withColumnRenamed("component", "label")
    sizes = named.groupBy("label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "label").select("batch", "node", "component", "size")
