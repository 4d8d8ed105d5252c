"""Column expressions for RDF terms and literal values.

Everything here builds Spark Columns from built-in functions, so the work
stays inside the JVM and in whole-stage code generation where Spark allows.
Results never depend on the session time zone: instants are read from text
that carries its own offset, and are written out in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphfold import vocab

# ISO-8601 date-time accepted by the feed: date, 'T', time, optional fraction,
# then 'Z', an offset or nothing (read as UTC).
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# xsd:decimal lexical form: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

DECIMAL_TYPE = "decimal(20,6)"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str, require_offset: bool = False) -> Column:
    """Parse ISO-8601 text with 'Z', '+hh:mm'/'-hh:mm' or no offset (UTC).

    Invalid text gives null; with require_offset, so does text without an
    offset.  Fractions beyond microseconds are truncated.
    """
    t = col(text)
    has_zone = t.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    ok = t.rlike(_ISO_DATETIME) & (has_zone if require_offset else F.lit(True))
    return F.when(ok, with_zone.try_cast("timestamp"))


def decimal_value(text: Column | str) -> Column:
    """xsd:decimal text as decimal(20,6), rounded half up; null if invalid or too large."""
    t = col(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(DECIMAL_TYPE))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as timestamp_ntz.

    Built from epoch microseconds so that the session time zone plays no part.
    """
    micros = F.unix_micros(col(ts))
    return F.expr(EPOCH_NTZ) + micros * F.expr("INTERVAL '0.000001' SECOND")


def utc_text(ts: Column | str) -> Column:
    """Fixed-width UTC text 'yyyy-MM-ddTHH:mm:ss.SSSSSSZ'; text order is time order."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def literal_value_columns(o: Column | str = "o", datatype: Column | str = "datatype") -> dict[str, Column]:
    """Native values of a literal by its datatype.

    value_string for plain and xsd:string literals, value_decimal for
    xsd:decimal and value_timestamp for xsd:dateTime; the others are null.
    """
    o, dt = col(o), col(datatype)
    return {
        "value_string": F.when(dt.isNull() | (dt == vocab.XSD_STRING), o),
        "value_decimal": F.when(dt == vocab.XSD_DECIMAL, decimal_value(o)),
        "value_timestamp": F.when(dt == vocab.XSD_DATETIME, iso_instant(o)),
    }


def typed_value_is_invalid(o: Column | str = "o", datatype: Column | str = "datatype") -> Column:
    """True for decimal and date-time literals whose text does not parse."""
    o, dt = col(o), col(datatype)
    return (
        ((dt == vocab.XSD_DECIMAL) & decimal_value(o).isNull())
        | ((dt == vocab.XSD_DATETIME) & iso_instant(o).isNull())
    )


# Escapes of N-Triples string literals, decoded one token at a time.
_PAIR = r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
_NT_ESCAPE_TOKENS = r"(" + _PAIR + r"|\\U[0-9A-Fa-f]{8}|\\u[0-9A-Fa-f]{4}|\\.|[^\\]+|\\$)"


# What is left of the escapes that name no character, once pairs and escaped backslashes are gone.
_NO_CHARACTER = r"\\u[dD][89a-fA-F]|\\U0000[dD][89a-fA-F]|\\U(?!00(0[0-9A-Fa-f]|10))[0-9A-Fa-f]{8}"


def names_no_character(text: Column | str) -> Column:
    """True for text with an escape of half a surrogate pair or beyond the last code point."""
    t = col(text)
    rest = F.regexp_replace(t, r"\\\\|" + _PAIR, "")
    return (t.contains("\\u") | t.contains("\\U")) & rest.rlike(_NO_CHARACTER)


def unescape_nt(text: Column | str) -> Column:
    """Decode \\t \\n \\r \\b \\f \\" \\' \\\\ \\uXXXX and \\UXXXXXXXX in literal text."""
    t = col(text)
    tokens = F.regexp_extract_all(t, F.lit(_NT_ESCAPE_TOKENS), 1)

    def decode(tok: Column) -> Column:
        return (
            F.when(tok == "\\t", "\t")
            .when(tok == "\\n", "\n")
            .when(tok == "\\r", "\r")
            .when(tok == "\\b", "\b")
            .when(tok == "\\f", "\f")
            .when(tok == '\\"', '"')
            .when(tok == "\\'", "'")
            .when(tok == "\\\\", "\\")
            .when(tok.startswith("\\U") & (F.length(tok) == 10),
                  F.decode(F.unhex(F.substring(tok, 3, 8)), "UTF-32"))
            .when(tok.startswith("\\u") & (F.length(tok) == 12),
                  F.decode(F.unhex(F.concat(F.substring(tok, 3, 4), F.substring(tok, 9, 4))), "UTF-16BE"))
            .when(tok.startswith("\\u") & (F.length(tok) == 6),
                  F.decode(F.unhex(F.substring(tok, 3, 4)), "UTF-16BE"))
            .otherwise(tok)
        )

    return F.when(t.contains("\\"), F.array_join(F.transform(tokens, decode), "")).otherwise(t)


def escape_nt(text: Column | str) -> Column:
    """Escape backslash, double quote, newline, carriage return and tab for N-Triples."""
    t = col(text)
    t = F.replace(t, F.lit("\\"), F.lit("\\\\"))
    t = F.replace(t, F.lit('"'), F.lit('\\"'))
    t = F.replace(t, F.lit("\n"), F.lit("\\n"))
    t = F.replace(t, F.lit("\r"), F.lit("\\r"))
    return F.replace(t, F.lit("\t"), F.lit("\\t"))


def nt_term(term: Column | str, kind: Column | str, datatype: Column | str, lang: Column | str) -> Column:
    """One RDF term in N-Triples syntax: <IRI>, _:label or a quoted literal."""
    term, kind, datatype, lang = col(term), col(kind), col(datatype), col(lang)
    literal = F.concat(F.lit('"'), escape_nt(term), F.lit('"'))
    return (
        F.when(kind == "iri", F.concat(F.lit("<"), term, F.lit(">")))
        .when(kind == "bnode", term)
        .when(lang.isNotNull(), F.concat(literal, F.lit("@"), lang))
        .when(datatype.isNotNull(), F.concat(literal, F.lit("^^<"), datatype, F.lit(">")))
        .otherwise(literal)
    )


def nt_subject(s: Column | str) -> Column:
    s = col(s)
    return F.when(s.startswith("_:"), s).otherwise(F.concat(F.lit("<"), s, F.lit(">")))


def nt_statement(s="s", p="p", o="o", o_kind="o_kind", datatype="datatype", lang="lang") -> Column:
    """S P O . with absolute IRIs, readable as both Turtle and N-Triples."""
    return F.concat_ws(
        " ", nt_subject(s), F.concat(F.lit("<"), col(p), F.lit(">")),
        nt_term(o, o_kind, datatype, lang), F.lit("."),
    )
