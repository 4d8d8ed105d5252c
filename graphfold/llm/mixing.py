"""Mixing sources by temperature: weights, repeats and the order in blocks.

The token share of every source is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is found by bisection, so
that the mixture has a wanted entropy, or repeats no document more often than
allowed.  The weights are then realised as passes over a permutation of each
source, dealt out evenly over blocks of a fixed number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphfold.functions.batches import slices
from graphfold.llm.words import find_words, text_bytes
from graphfold.session import cut_lineage

#: Parts of each source's permutation, whose tokens are counted; within a part documents are placed by hash.
PARTS = 1024
BLOCK_TOKENS = 1 << 20
#: Halvings of the exponent's range that one pass over the source shares looks ahead, and passes.
AHEAD, PASSES = 5, 5


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = np.diff(find_words(*text_bytes(batch.column("text")))[2])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(words.astype(np.int64))], ["doc_id", "source", "n_tokens"])


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent the entropy of the mixture and how often its most repeated source recurs."""
    s, x = F.col("share"), F.col("x")
    row = F.pow(s, x)
    each = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("x")).groupBy("x").agg(
        F.sum(row).alias("z"), F.sum(row * F.ln(s)).alias("l"), F.max(F.pow(s, x - 1)).alias("most"), F.min(F.pow(s, x - 1)).alias("least")
    )
    found = {r["x"]: (np.log(r["z"]) - r["x"] * r["l"] / r["z"], r["most"] / r["least"]) for r in each.collect()}
    return [found[x] for x in exponents]


def find_exponent(shares: DataFrame, max_repeats: float, entropy: float | None = None) -> float:
    """The exponent whose mixture meets the target, by bisection between 0 and 1.

    With an entropy (in nats) it is the largest exponent that reaches it, and
    else the smallest that repeats no source more than max_repeats times while
    the least repeated one is read once.  Where the target cannot be met the
    nearest end of the range is returned.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        grid = np.linspace(low, high, 2**AHEAD + 1)
        kept = [m[0] >= entropy if entropy is not None else m[1] > max_repeats for m in _measures(shares, grid[1:-1].tolist())]
        at = sum(kept)  # the measures fall with the exponent
        low, high = grid[at], grid[at + 1]
    return float(high if entropy is None else low)


def mixing_plan(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None) -> DataFrame:
    """Rows (source, part, weight, repeats, start, width): how often each part of each source is read.

    Every document is read at least once; the token budget is the smallest
    that allows it at the mixture's weights.  start is the share of the
    source's tokens before the part, and width the share in it.
    """
    light = docs.select("doc_id", "source", "text").mapInArrow(_count_words, "doc_id long, source string, n_tokens long")
    parts = cut_lineage(light.groupBy("source", _part().alias("part")).agg(F.sum("n_tokens").alias("tokens")))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("total"))
    tokens = sources.agg(F.sum("total")).first()[0] or 0
    shares = cut_lineage(sources.where("total > 0").withColumn("share", F.col("total") / F.lit(float(tokens or 1))))
    x = find_exponent(shares, max_repeats, entropy) if tokens else 1.0
    sums = shares.agg(F.sum(F.pow("share", F.lit(x))), F.min(F.pow("share", F.lit(x - 1)))).first()
    whole, least = sums[0] or 1.0, sums[1] or 1.0
    weights = shares.select(F.col("source").alias("_source"), "total", (F.pow("share", F.lit(x)) / whole).alias("weight"), (F.pow("share", F.lit(x - 1)) / least).alias("repeats"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("part")) - F.col("tokens")
    planned = parts.withColumn("before", before).join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
    return planned.select(
        "source", "part", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.coalesce("repeats", F.lit(1.0)).alias("repeats"),
        F.coalesce(F.col("before") / F.col("total"), F.lit(0.0)).alias("start"), F.coalesce(F.col("tokens") / F.col("total"), F.lit(0.0)).alias("width"),
        F.lit(float(tokens)).alias("corpus_tokens"), F.coalesce(F.col("total") / F.lit(float(tokens or 1)), F.lit(0.0)).alias("share"),
    )


def _part() -> Column:
    """A document's part of its source's permutation."""
    return F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")


def mix_sources(docs: DataFrame, plan: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """docs, each row as often as the plan reads it, with weight, copy and block.

    Columns of docs with one of these three names are replaced.  Blocks follow
    each other in training; each holds every source at its weight.  A row whose source is null belongs to the source of nulls, and
    one without a doc_id to one part of it.  Sources without words are read
    once.
    """
    part = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    each = docs.withColumn("_at", _part()).join(part, (F.col("_at") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    within = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    each = each.withColumn("_place", F.col("_start") + F.col("_width") * within)
    times = F.greatest(F.ceil(F.col("_repeats") - F.col("_place") - 1e-9), F.lit(1)).cast("int")
    budget = F.col("_corpus_tokens") * F.when(F.col("_weight") > 0, F.col("_share") * F.col("_repeats") / F.col("_weight")).otherwise(1.0)
    blocks = F.greatest(F.ceil(budget / block_tokens), F.lit(1))
    each = each.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1))).withColumn("weight", F.col("_weight"))
    block = F.least(F.floor((F.col("copy") + F.col("_place")) / F.col("_repeats") * blocks), blocks - 1)
    added = ["weight", "copy", "block"]
    return each.withColumn("block", block).select(*(c for c in docs.columns if c not in added), *added)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents: rows (doc_id, source, weight, copy, block, position)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source"), mixing_plan(docs))
    order = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "copy"), "doc_id", "copy")
    return mixed.withColumn("position", F.row_number().over(order).cast("long"))
