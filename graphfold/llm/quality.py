"""Quality rules for documents, judged line by line, in DataFrame expressions only.

First the lines that are navigation, boilerplate or mostly marks are removed;
then a document is rejected when that took too much of its text, or when it is
short or repeats itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Marks that running text hardly uses; a line made of them to a tenth or more fails.
MARKS = "[#*$%&|<>!=~^_{}\\\\]"
MAX_MARKS = 0.08
#: Words between bars or arrows: a menu, a table of links or a breadcrumb trail.
SEPARATORS = ("|", "»", "›", "•")
#: Phrases of page furniture; a line that has one fails, whatever its case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "back to top", "cookie policy", "enable javascript", "privacy policy",
    "sign up for our newsletter", "skip to content", "skip to main content", "subscribe to our", "terms of service", "terms of use",
)
MAX_LOSS, MIN_WORDS, MAX_REPEATED = 0.5, 50, 0.5


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def _has_any(text: Column, parts: tuple[str, ...]) -> Column:
    return reduce(or_, [F.contains(text, F.lit(part)) for part in parts])


def line_fails(line: Column, lower: Column) -> Column:
    """Whether a line is navigation, boilerplate or mostly marks; lower is the line in lower case."""
    marks, bars = _count(line, MARKS), F.length(line) - F.length(F.translate(line, "".join(SEPARATORS), ""))
    return (marks > F.length(line) * MAX_MARKS) | ((bars >= 3) & (bars * 4 >= _count(line, " "))) | _has_any(lower, BOILERPLATE)


def with_clean_text(docs: DataFrame) -> DataFrame:
    """Add clean_text, the text without the lines that fail; most texts hold no mark or phrase and stay as they are."""
    lines = F.filter(F.split("text", "\n"), lambda line, k: ~line_fails(line, F.get(F.col("_lower_lines"), k)))
    suspect = F.col("text").rlike(MARKS) | _has_any(F.col("text"), SEPARATORS) | _has_any(F.col("_lower"), BOILERPLATE)
    return (
        docs.withColumn("_lower", F.lower("text"))
        .withColumn("_lower_lines", F.when(suspect, F.split("_lower", "\n")))
        .withColumn("clean_text", F.when(F.col("_lower_lines").isNotNull(), F.array_join(lines, "\n")).otherwise(F.col("text")))
        .drop("_lower", "_lower_lines")
    )


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to docs (text); null has no words.

    n_repeat_words counts the words that lie in a run of three words which the
    text has at least twice.  The runs are hashed and sorted with their
    positions in the low bits, so equal runs become neighbours: the cost is
    that of a sort, also for a text of one word repeated a million times.
    """
    at = lambda array, k: F.get(array, k)  # null outside the array
    position = lambda packed: packed.bitwiseAND(F.col("_mask"))
    run = lambda packed: at(F.col("_runs"), position(packed).cast("int"))
    near = lambda packed, other: packed.bitwiseXOR(other).between(0, F.col("_mask")) & (run(packed) == run(other))
    same = lambda packed, k: F.coalesce(near(packed, at(F.col("_sorted"), k)), F.lit(False))
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    none = F.array().cast("array<string>")
    numbered = F.transform("_runs", lambda x, k: F.call_function("shiftleft", x, F.col("_bits")).bitwiseOR(k.cast("long")))
    repeated = F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    reach = F.transform("_places", lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(at(F.col("_places"), k + 1) - x, F.lit(3).cast("long"))))
    return (
        docs.withColumns({
            "n_symbols": F.coalesce(_count(F.col("text"), SYMBOLS), F.lit(0)).cast("long"),
            "_lines": F.coalesce(lines, none),
            "_words": F.when(trimmed != "", F.split(trimmed, SPACE_RUN)).otherwise(none),
        })
        .withColumns({
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "_hashes": F.transform("_words", lambda x: F.xxhash64(x)),
        })
        .drop("_lines", "_words")
        .withColumn("_runs", F.transform(
            F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda x, k: F.xxhash64(x, at(F.col("_hashes"), k + 1), at(F.col("_hashes"), k + 2)),
        ))
        .withColumns({
            "_repeats": F.size(F.array_distinct("_runs")) < F.size("_runs"),
            "_bits": F.length(F.bin("n_words")),
            "_mask": F.expr("shiftleft(1L, length(bin(n_words))) - 1"),
        })
        .withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(numbered)))
        .withColumn("_places", F.sort_array(F.transform(repeated, position)))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")))
        .drop("_hashes", "_runs", "_repeats", "_bits", "_mask", "_sorted", "_places")
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, ...) with its word counts, clean_text, base_failed and kept.

    clean_text is the text without the lines that fail, null when the text is
    null.  base_failed marks documents of under MIN_WORDS words or with over
    MAX_REPEATED of them in repeated runs.  kept is false for those, and for
    documents that lose over MAX_LOSS of their characters with their failing
    lines.  Every row of docs gives one row.
    """
    counted = with_word_counts(with_clean_text(docs))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MAX_REPEATED))
    left = F.length("clean_text") >= F.length("text") * (1 - MAX_LOSS)
    judged = counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.coalesce(left, F.lit(False)))
    # The rows leave through a generator, so that filters on them stay above it and do not repeat all that is counted.
    return judged.select(F.inline(F.array(F.struct("*"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    cleaned = clean_documents(docs)
    return cleaned.select("doc_id", *counts, "base_failed", "kept", F.coalesce(F.length("clean_text"), F.lit(0)).cast("long").alias("clean_chars"))
