"""Read CSV extracts delivered as text lines (file, line_no, line).

Each file is one CSV text whose first line is the header.  Columns are
matched by header name (name, place, age), not by position, so extracts with
reordered headers load correctly.  Lines that cannot become typed rows are
reported with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPECTED = ["name", "place", "age"]
# One field after its comma: a double-quoted run (with "" for a quote) or text
# up to the next comma.  The line gets a leading comma so that no field match
# is empty, which keeps the scan from skipping a field that starts the line.
# Possessive, so that a field of any length needs no stack; text after a closing quote stays in its field.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'


def split_fields(text: Column) -> Column:
    """Fields of one CSV line, split on commas outside double quotes, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))


def _text(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+$", "")


def _strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs and other blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: the cleaned header text, its trimmed column names, and these in lower case."""
    first = (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file").agg(F.min_by("line", "line_id").alias("header_line"))
    )
    clean = _strip(F.regexp_replace(_text(F.col("header_line")), "^\ufeff", ""))
    names = F.transform(split_fields(clean), _strip)
    return first.select("file", clean.alias("header_text"), names.alias("names"), F.transform(names, F.lower).alias("columns"))


def _split_lines(lines: DataFrame) -> DataFrame:
    """The non-empty lines after the header of each file, with their fields and the header's columns."""
    body = lines.filter(F.col("line_no") > 1).withColumn("_text", _text(F.col("line")))
    body = body.filter(~F.col("_text").rlike(r"^\s*$"))
    return body.join(headers(lines), "file").withColumn("_fields", split_fields(F.col("_text")))


def _classified(lines: DataFrame) -> DataFrame:
    rows = _split_lines(lines)

    def field(name: str) -> Column:
        pos = F.array_position("columns", name)
        v = F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))
        return F.when(v != "", v)

    age = field("age")
    age_ok = age.isNull() | (age.rlike(r"^-?[0-9]+$") & age.try_cast("int").isNotNull())
    reason = (
        F.when(F.size("_fields") != F.size("columns"), "field_count")
        .when(~age_ok, "bad_age")
    )
    return rows.select(
        "file", F.col("line_no").cast("int").alias("line_no"), "line",
        field("name").alias("name"), field("place").alias("place"),
        F.when(age_ok, age.try_cast("int")).alias("age"), reason.alias("reason"),
    )


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows (file, line_no, name, place, age) of every good line after the header."""
    return _classified(lines).filter(F.col("reason").isNull()).select("file", "line_no", "name", "place", "age")


def csv_bad_rows(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, reason) for non-empty lines that cannot become typed rows."""
    return _classified(lines).filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def csv_header_drift(lines: DataFrame) -> DataFrame:
    """Per file: the header, its columns and 'ok', 'reordered', 'missing' or 'extra'."""
    h = headers(lines).withColumn("header", F.lower(F.col("header_text")))
    cols = F.transform(F.split(F.col("header"), ",", -1), lambda c: _strip(c))
    expected = F.array(*[F.lit(c) for c in EXPECTED])
    present = F.size(F.array_intersect(F.array_distinct(cols), expected))
    status = (
        F.when(cols == expected, "ok")
        .when(present < len(EXPECTED), "missing")
        .when(F.size(cols) == len(EXPECTED), "reordered")
        .otherwise("extra")
    )
    return h.select("file", "header", cols.alias("columns"), status.alias("status"))


# Types from the narrowest to the widest; a value fits 'string' in any case.
TYPES = ["int", "bigint", "double", "timestamp", "boolean", "string"]


def types_of(value: Column) -> Column:
    """The types of TYPES that a text fits, as a set of bits whose lowest is that of the first."""
    whole = value.rlike(r"\A-?[0-9]+\z")
    fits = [
        whole & value.try_cast("int").isNotNull(),
        whole & value.try_cast("bigint").isNotNull(),
        value.rlike(r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z") & value.try_cast("timestamp").isNotNull(),
        F.lower(value).isin("true", "false"),
        F.lit(True),
    ]
    return sum((F.when(fit, 1 << k).otherwise(0) for k, fit in enumerate(fits)), F.lit(0))


def csv_schema_infer(lines: DataFrame) -> DataFrame:
    """(file, position, name, type, rows, filled) of every header column of each file.

    type is the first of TYPES that all non-empty fields of the column fit.
    Which types fit is kept as bits, and those of all values are combined by
    "and", in any order: one pass over the lines, with as many groups as
    there are columns.  rows counts the lines with as many fields as the
    header, filled their non-empty fields of the column.
    """
    fields = _split_lines(lines).filter(F.size("_fields") == F.size("columns")).select("file", F.posexplode("_fields").alias("at", "value"))
    value = F.when(F.col("value") != "", F.col("value"))
    seen = fields.groupBy("file", "at").agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("filled"),
        F.bit_and(F.when(value.isNotNull(), types_of(value))).alias("types"))
    first = F.coalesce(*(F.when(F.col("types").bitwiseAND(1 << k) != 0, name) for k, name in enumerate(TYPES)), F.lit("string"))
    return headers(lines).select("file", F.posexplode("names").alias("at", "name")).join(seen, ["file", "at"], "left").select(
        "file", (F.col("at") + 1).alias("position"), "name", first.alias("type"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))
