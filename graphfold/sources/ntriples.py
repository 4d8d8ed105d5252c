"""Read N-Triples lines into the triple table.

The input holds one text line per row (batch, line).  A line is parsed with a
single regular expression after trimming; one batch is one file, so blank
labels are kept as written.  Lines that are empty or comments are skipped;
all other lines that are not a statement are counted per batch as malformed.
Line order does not matter, so the work splits freely across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold.functions.terms import names_no_character, unescape_nt
from graphfold.session import spread

_IRI = r'<([^ <>"]*)>'
_BNODE = r"(_:\S+?)"
_LANG = r"([A-Za-z]+(?:-[A-Za-z0-9]+)*)"
# subject, predicate, object ('<iri>', '_:label' or a literal with optional
# @lang or ^^<datatype>) and a final '.', separated by spaces or tabs.  The
# literal body uses possessive runs so long texts do not deepen the regex
# engine's recursion.
STATEMENT = (
    r"^(?:" + _IRI + "|" + _BNODE + r")[ \t]+" + _IRI + r"[ \t]+(?:" + _IRI + "|" + _BNODE
    + r'|"((?:[^"\\]++|\\.)*+)"(?:@' + _LANG + r"|\^\^" + _IRI + r")?)[ \t]*\.$"
)
_G_S_IRI, _G_S_BNODE, _G_P, _G_O_IRI, _G_O_BNODE, _G_LIT, _G_LANG, _G_DT = range(1, 9)


_SEP = "\u0001"
# Groups in the order they are written out by one regexp_replace pass; the
# literal text goes last so that a separator inside it cannot shift the others.
_ORDER = (_G_S_IRI, _G_S_BNODE, _G_P, _G_O_IRI, _G_O_BNODE, _G_LANG, _G_DT, _G_LIT)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: kind 'statement', 'skip' (empty or comment) or 'malformed'.

    Keeps the input columns and adds s, p, o, o_kind, datatype, lang for
    statements (null otherwise).  A statement is matched once to test it and
    once to write all its parts out, instead of once per part.
    """
    t = F.regexp_replace(F.regexp_replace(F.col("line"), r"^[ \t]+", ""), r"[ \t\r]+$", "")
    d = spread(lines).withColumn("_t", t)
    kind = (
        F.when((F.col("_t") == "") | F.col("_t").startswith("#"), "skip")
        .when(F.col("_t").rlike(STATEMENT) & ~names_no_character("_t"), "statement")
        .otherwise("malformed")
    )
    d = d.withColumn("kind", kind)
    stmt = F.col("kind") == "statement"
    packed = F.split(F.regexp_replace("_t", STATEMENT, _SEP.join(f"${i}" for i in _ORDER)), _SEP)
    d = d.withColumn("_g", F.when(stmt, packed))

    def g(i: int):
        fast = F.col("_g")[_ORDER.index(i)]
        # A separator character inside an IRI would shift the parts: match that line per part.
        return F.when(F.size("_g") == len(_ORDER), fast).otherwise(F.regexp_extract(F.col("_t"), STATEMENT, i))

    o_iri, o_bnode = g(_G_O_IRI), g(_G_O_BNODE)
    o_start = F.regexp_extract(F.col("_t"), r"^\S+[ \t]+\S+[ \t]+(.)", 1)
    o_kind = F.when(o_start == "<", "iri").when(o_start == "_", "bnode").otherwise("literal")
    return d.withColumns({
        "s": F.when(stmt, F.when(g(_G_S_BNODE) != "", g(_G_S_BNODE)).otherwise(g(_G_S_IRI))),
        "p": F.when(stmt, g(_G_P)),
        "o_kind": F.when(stmt, o_kind),
    }).withColumns({
        "o": F.when(stmt, F.when(F.col("o_kind") == "iri", o_iri)
                    .when(F.col("o_kind") == "bnode", o_bnode)
                    .otherwise(unescape_nt(g(_G_LIT)))),
        "datatype": F.when(stmt & (F.col("o_kind") == "literal") & (g(_G_DT) != ""), g(_G_DT)),
        "lang": F.when(stmt & (F.col("o_kind") == "literal") & (g(_G_LANG) != ""), F.lower(g(_G_LANG))),
    }).drop("_t", "_g")


TRIPLE = ["batch", "s", "p", "o", "o_kind", "datatype", "lang"]


def ntriples_scan(lines: DataFrame) -> DataFrame:
    """One row per distinct (batch, s, p, o, o_kind, datatype, lang)."""
    return (
        parse_lines(lines.select("batch", "line"))
        .filter(F.col("kind") == "statement")
        .select(*TRIPLE)
        .distinct()
    )


def malformed_counts(lines: DataFrame) -> DataFrame:
    """Per batch, the number of lines that are neither statements, empty nor comments.

    Every batch of the input gets a row, with 0 when all its lines are fine.
    """
    return (
        parse_lines(lines.select("batch", "line"))
        .groupBy("batch")
        .agg(F.count(F.when(F.col("kind") == "malformed", 1)).alias("malformed"))
    )


def statement_copies(lines: DataFrame) -> DataFrame:
    """Triples stated on two or more lines of the same batch, with the number of lines."""
    return (
        parse_lines(lines.select("batch", "line"))
        .filter(F.col("kind") == "statement")
        .groupBy(*TRIPLE)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
