"""Data-quality checks and profiles of triple tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.functions.terms import literal_value_columns, typed_value_is_invalid
from graphfold.operators.holdings import portfolios
from graphfold.operators.match import TRIPLE, edges


def literal_values(g: DataFrame) -> DataFrame:
    """Every literal triple with its native value by datatype (lexical form kept in o)."""
    lit = g.filter(F.col("o_kind") == "literal")
    return lit.select("batch", "s", "p", "o", "datatype", "lang").withColumns(literal_value_columns())


def malformed_literals(g: DataFrame) -> DataFrame:
    """Decimal and date-time literals whose text does not parse as their datatype."""
    return g.filter((F.col("o_kind") == "literal") & typed_value_is_invalid()).select(
        "batch", "s", "p", "o", "datatype")


def dangling_links(g: DataFrame) -> DataFrame:
    """(batch, p, target, referrers) for links to nodes the batch never describes."""
    links = g.filter(F.col("o_kind").isin("iri", "bnode") & (F.col("p") != vocab.RDF_TYPE)).select(
        "batch", "s", "p", F.col("o").alias("target"))
    subjects = g.select("batch", F.col("s").alias("target")).distinct()
    return (
        links.join(subjects, ["batch", "target"], "left_anti")
        .groupBy("batch", "p", "target")
        .agg(F.count_distinct("s").alias("referrers"))
    )


def untagged_portfolios(g: DataFrame) -> DataFrame:
    """Portfolios without a literal tag, their constituent count and whether they fail the batch."""
    ports = portfolios(g)
    tagged = g.filter((F.col("p") == vocab.HAS_TAG) & (F.col("o_kind") == "literal")).select(
        "batch", F.col("s").alias("node")).distinct()
    untagged = ports.join(tagged, ["batch", "node"], "left_anti")
    cons = edges(g, vocab.HAS_CONSTITUENT).groupBy("batch", "node").agg(F.count(F.lit(1)).alias("constituents"))
    return untagged.join(cons, ["batch", "node"], "left").select(
        "batch", F.col("node").alias("portfolio"),
        F.coalesce("constituents", F.lit(0)).cast("bigint").alias("constituents"),
    ).withColumn("fails", F.col("constituents") > 0)


def multi_typed_nodes(g: DataFrame) -> DataFrame:
    """(batch, s, types) for nodes with two or more distinct IRI types, sorted."""
    return (
        g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o_kind") == "iri"))
        .groupBy("batch", "s").agg(F.sort_array(F.collect_set("o")).alias("types"))
        .filter(F.size("types") >= 2)
    )


def inverse_link_mismatch(g: DataFrame, pairs=vocab.INVERSE_PAIRS) -> DataFrame:
    """Links whose stated inverse is missing, and inverses whose forward link is missing."""
    mapping = F.create_map(*[F.lit(x) for fwd, inv in pairs for x in (inv, fwd)])
    forward_set = [fwd for fwd, _ in pairs]
    inverse_set = [inv for _, inv in pairs]
    fwd = g.filter(F.col("p").isin(forward_set)).select(
        "batch", F.col("p").alias("forward"), F.col("s").alias("a"), F.col("o").alias("b")).distinct()
    inv = g.filter(F.col("p").isin(inverse_set)).select(
        "batch", mapping[F.col("p")].alias("forward"), F.col("o").alias("a"), F.col("s").alias("b")).distinct()
    described = g.select("batch", F.col("s").alias("b")).distinct()
    missing_inverse = (
        fwd.join(described, ["batch", "b"], "left_semi")
        .join(inv, ["batch", "forward", "a", "b"], "left_anti")
        .withColumn("side", F.lit("missing_inverse"))
    )
    missing_forward = inv.join(fwd, ["batch", "forward", "a", "b"], "left_anti").withColumn(
        "side", F.lit("missing_forward"))
    return missing_inverse.unionByName(missing_forward).select("batch", "forward", "a", "b", "side")


def predicate_profile(g: DataFrame) -> DataFrame:
    """Per (batch, p): triples, distinct subjects and triples by object kind."""
    return g.groupBy("batch", "p").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("s").alias("subjects"),
        F.count(F.when(F.col("o_kind") == "iri", 1)).alias("iri_objects"),
        F.count(F.when(F.col("o_kind") == "bnode", 1)).alias("bnode_objects"),
        F.count(F.when(F.col("o_kind") == "literal", 1)).alias("literal_objects"),
    )


def class_instance_counts(g: DataFrame) -> DataFrame:
    """Per (batch, class): distinct subjects typed with that IRI class."""
    return (
        g.filter((F.col("p") == vocab.RDF_TYPE) & (F.col("o_kind") == "iri"))
        .groupBy("batch", F.col("o").alias("class"))
        .agg(F.count_distinct("s").alias("instances"))
    )


def literal_datatype_profile(g: DataFrame) -> DataFrame:
    """Per (p, datatype, lang) over all batches: distinct literals and those that fail to parse."""
    lit = g.filter(F.col("o_kind") == "literal").select(
        "p", "datatype", "lang", "batch", "s", "o").distinct()
    return lit.groupBy("p", "datatype", "lang").agg(
        F.count(F.lit(1)).alias("literals"),
        F.count(F.when(typed_value_is_invalid(), 1)).alias("invalid"),
    )


def subjects_objects_per_predicate(g: DataFrame) -> DataFrame:
    """Per predicate over all batches: distinct (batch, s) subjects and distinct objects.

    Counted exactly; Spark splits each distinct count into two aggregation
    steps keyed by (p, value), so a predicate holding most triples is still
    spread over tasks.
    """
    return g.groupBy("p").agg(
        F.count_distinct("batch", "s").alias("subjects"),
        F.count_distinct(F.struct("o", "o_kind", "datatype", "lang")).alias("objects"),
    )


def triple_sample(g: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each triple independently with probability fraction, decided by its content and seed.

    The decision hashes the triple's text with the seed, so reruns give the
    same rows whatever the partitioning or task retries.
    """
    key = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in TRIPLE])
    unit = (F.pmod(key, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return g.filter(unit < F.lit(fraction))


def graph_diff(g: DataFrame) -> DataFrame:
    """Triples added and removed between each feed date and the feed's previous date.

    Batches named landing/ntriples/<feed>/<yyyy-MM-dd>/<file> belong to a
    feed and date; blank-node triples are left out since their labels are
    local to a file.
    """
    pattern = r"^landing/ntriples/([^/]+)/(\d{4}-\d{2}-\d{2})/[^/]+$"
    dated = g.filter(F.col("batch").rlike(pattern)).select(
        F.regexp_extract("batch", pattern, 1).alias("feed"),
        F.regexp_extract("batch", pattern, 2).try_cast("date").alias("day"),
        *[c for c in TRIPLE if c != "batch"],
    ).filter(F.col("day").isNotNull())
    days = dated.select("feed", "day").distinct()  # also days with blank-node triples alone
    dated = dated.filter(~F.col("s").startswith("_:") & (F.col("o_kind") != "bnode")).distinct()
    # Previous feed date by a self-join on the small (feed, day) table and a max.
    prev = (
        days.alias("d").join(days.alias("e"), (F.col("d.feed") == F.col("e.feed")) & (F.col("e.day") < F.col("d.day")))
        .groupBy(F.col("d.feed").alias("feed"), F.col("d.day").alias("day"))
        .agg(F.max("e.day").alias("prev_day"))
    )
    cur = dated.join(prev, ["feed", "day"])
    old = dated.withColumnRenamed("day", "prev_day").join(prev, ["feed", "prev_day"])
    cols = ["s", "p", "o", "o_kind", "datatype", "lang"]
    key = ["feed", "day", "prev_day"] + cols
    a, b = cur.select(*key).alias("a"), old.select(*key).alias("b")
    same = null_safe_equal(a, b, key)
    added = a.join(b, same, "left_anti").withColumn("change", F.lit("added"))
    removed = b.join(a, null_safe_equal(b, a, key), "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("feed", "day", "prev_day", "change", *cols)


def null_safe_equal(left: DataFrame, right: DataFrame, columns) -> "F.Column":
    """Join condition equating columns of two frames, with null equal to null."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def graph_schema_summary(g: DataFrame) -> DataFrame:
    """Which classes link to which classes and datatypes, by which predicate, over all batches.

    A node has all its stated classes, or the one class null.  Links are
    counted per subject before the subject's classes are looked up, and both
    joins go by node, never by class, so a class may hold most of the graph.
    links counts triples so linked, subjects the nodes they leave.
    """
    typed = (F.col("p") == vocab.RDF_TYPE) & (F.col("o_kind") == "iri")
    classes = g.filter(typed).groupBy("batch", F.col("s").alias("node")).agg(F.collect_set("o").alias("classes"))
    links = g.filter(F.col("p") != vocab.RDF_TYPE)

    datatype = F.coalesce("datatype", F.when(F.col("lang").isNotNull(), vocab.RDF_LANG_STRING).otherwise(vocab.XSD_STRING))
    to_literals = links.filter("o_kind = 'literal'").select("batch", "s", "p", F.lit("datatype").alias("target_kind"), datatype.alias("target"))
    to_nodes = links.filter("o_kind != 'literal'").withColumnRenamed("o", "node").join(classes, ["batch", "node"], "left").select(
        "batch", "s", "p", F.lit("class").alias("target_kind"), F.explode_outer("classes").alias("target"))
    per_subject = to_literals.unionByName(to_nodes).groupBy("batch", F.col("s").alias("node"), "p", "target_kind", "target").agg(F.count(F.lit(1)).alias("links"))
    return per_subject.join(classes, ["batch", "node"], "left").select(
        F.explode_outer("classes").alias("subject_class"), F.col("p").alias("predicate"), "target_kind", "target", "links",
    ).groupBy("subject_class", "predicate", "target_kind", "target").agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("subjects"))
