"""Near-duplicate documents by b-bit MinHash signatures.

Each document is its set of five-word shingles.  128 minima are taken of the
set; groups of four whole minima make band keys, and of each minimum only the
two lowest bits are kept, packed into four long values.  Documents that share
a band key are candidates, the packed bits give an estimate of their
similarity that allows for chance agreement, and what may reach the threshold
is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.llm.components import components
from graphfold.functions.batches import slices
from graphfold.llm.words import LOWER, find_words, hash_words, mix, text_bytes
from graphfold.session import cut_lineage

#: Sets with a similarity of 0.8 share no band once in 300,000 times, with 0.85 once in 50 million.
MINIMA, BITS, BANDS, BAND_ROWS, SHINGLE = 128, 2, 24, 4, 5
LONGS = MINIMA * BITS // 64
#: How far the estimate may lie below the threshold: about five standard deviations.
MARGIN = 0.2
#: Bits of the map that tells which shingles a set may hold, as long values.
MAP_LONGS = 32
#: Rounds in which each band group is compared with one central member; what is left then is compared pairwise.
CENTRE_ROUNDS = 3
_random = np.random.default_rng(8)
_FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_PLACES = _random.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A-Z are lower-cased.  A text with fewer words than a shingle has one
    shingle, its whole sequence; one without words has none.
    """
    raw, rows = text_bytes(texts)
    raw = LOWER[raw]
    first, last, before = find_words(raw, rows)
    words = hash_words(raw, first, last)
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs += words[k : k + len(runs)] * _PLACES[k]
    runs = mix(runs)
    out = []
    for a, b in zip(before[:-1], before[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a : b - SHINGLE + 1]))
        elif b > a:
            out.append(mix(np.array([(words[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _signed(rows: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists of long."""
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.uint64).view(np.int64).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        digest = np.zeros((len(sets), 2), np.uint64)
        packed = np.zeros((len(sets), LONGS), np.uint64)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        if len(full):
            joined = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            digest[full, 0] = np.add.reduceat(mix(joined), starts)
            digest[full, 1] = np.add.reduceat(mix(joined ^ np.uint64(0x5555)), starts)
            short, least = (joined >> np.uint64(32)).astype(np.uint32), np.empty((MINIMA, len(full)), np.uint32)
            turned = np.empty_like(short)
            for k in range(MINIMA):
                np.multiply(short, _FACTORS[k], out=turned)
                np.bitwise_xor(turned, _SHIFTS[k], out=turned)
                np.minimum.reduceat(turned, starts, out=least[k])
            low = (least & np.uint32(2**BITS - 1)).astype(np.uint64)
            each = 64 // BITS
            for k in range(MINIMA):
                packed[full, k // each] |= low[k] << np.uint64(BITS * (k % each))
            for k in range(BANDS):
                key = np.full(len(full), k + 1, np.uint64)
                for row in least[k * BAND_ROWS : (k + 1) * BAND_ROWS]:
                    key = mix(key * np.uint64(31) + row)
                bands[full, k] = key
        one, two = (pa.array(np.ascontiguousarray(digest[:, k]).view(np.int64)) for k in range(2))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), one, two, _signed(packed), _signed(bands)],
            ["doc_id", "n_shingles", "digest", "digest2", "packed", "bands"],
        )


def _bit_map(shingles: np.ndarray) -> np.ndarray:
    """A bit for each remainder that a shingle of the set leaves."""
    bits = np.zeros(64 * MAP_LONGS, bool)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64)
        maps = _signed(np.array([_bit_map(s) for s in sets]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), maps], ["doc_id", "shingles", "map"])


def estimate(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two packed signatures, corrected for bits that agree by chance."""
    differ = F.lit(0)
    for k in range(LONGS):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / 2**BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


def least_difference(a: str, b: str) -> Column:
    """The least number of shingles that only one of two sets holds: one for each bit in which their maps differ."""
    differ = F.lit(0)
    for k in range(MAP_LONGS):
        differ = differ + F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k]))
    return differ


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per row of docs (doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least the threshold; component_id is the smallest doc_id reachable
    over links and kept marks the document that has it.  Documents without
    words are linked with nothing.  Rows that repeat a doc_id count as one
    document with several texts; rows without a doc_id can be linked and are
    never kept when another row of the component has one.

    Equal sets are first reduced to one representative, so copies cost one
    row each.  A band group is not expanded into pairs: its most central
    member (the one whose band groups are the largest) is compared with the
    others, and groups whose members are all linked to it are finished.  After
    CENTRE_ROUNDS such rounds the pairs left between different components are
    tried with the estimate inside the join, so only likely links leave it.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, digest long, digest2 long, packed array<long>, bands array<long>"))
    by_set = ["n_shingles", "digest", "digest2"]
    classes = cut_lineage(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*by_set)
        .agg(F.min("doc_id").alias("id"), F.first("packed").alias("packed"), F.first("bands").alias("bands"))
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).where("n > 1 and low < high")
    members = cut_lineage(members.join(shared.select("band", "n"), "band").distinct())
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    packed = cut_lineage(classes.select("id", "packed", "bands", "n_shingles").join(central, "id"))
    sets = docs.join(packed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>, map array<long>")
    sets = cut_lineage(sets.select(F.col("doc_id").alias("id"), "shingles", "map").distinct())
    open_rows = cut_lineage(members.join(central, "id").select("band", "id", "weight"))
    found = None
    for _ in range(CENTRE_ROUNDS):
        centre = open_rows.groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("c"))
        centre = centre.select("band", (-F.col("c.id")).alias("a"))
        tried = cut_lineage(open_rows.join(centre, "band").where("id != a").select("band", "a", F.col("id").alias("b"), "weight"))
        links = cut_lineage(_confirmed(_likely(tried.select("a", "b").distinct(), packed, threshold), sets, threshold))
        found = links if found is None else found.unionByName(links)
        apart = tried.join(links, ["a", "b"], "left_anti").select("band").distinct()
        open_rows = cut_lineage(tried.join(apart, "band", "left_semi").select("band", F.col("b").alias("id"), "weight"))
        if open_rows.isEmpty():
            break
    labels = components(found)
    open_rows = open_rows.select("band", "id").join(labels, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    mixed = open_rows.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    open_rows = cut_lineage(open_rows.join(mixed.select("band"), "band", "left_semi"))
    if not open_rows.isEmpty():
        found = _confirmed(_likely_within_groups(open_rows, packed, sets, threshold), sets, threshold)
        labels = components(found.unionByName(labels.toDF("a", "b")))
    named = classes.select(*by_set, "id").join(labels, "id", "left").select(*by_set, F.coalesce("component_id", "id").alias("component_id"))
    out = signed.select("doc_id", *by_set).join(named, by_set, "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _likely_within_groups(open_rows: DataFrame, packed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of one band group and different components that may reach the threshold.

    open_rows has band, id and component_id.
    """
    shared = cut_lineage(_shared_shingles(open_rows, sets, threshold))
    one = open_rows.join(packed, "id").join(shared, "id").join(sets.select("id", "map"), "id")
    names = {"id": "", "component_id": "c", "packed": "p", "n_shingles": "n", "shared": "s", "bands": "b", "map": "m"}
    one = cut_lineage(one.select("band", *[F.col(c).alias(f"{name}a") for c, name in names.items()]))
    two = one.select(F.col("band").alias("other"), *[F.col(f"{name}a").alias(f"{name}b") for name in names.values()])
    most = F.least("sa", "sb")
    possible = most >= (F.col("na") + F.col("nb") - most) * threshold - 1e-6
    likely = (F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & possible & (estimate("pa", "pb") >= threshold - MARGIN)
    whole, differ = F.col("na") + F.col("nb"), least_difference("ma", "mb")
    likely = likely & (whole - differ >= (whole + differ) * threshold - 1e-6)  # twice the intersection, twice the union
    likely = likely & (F.array_min(F.array_intersect("ba", "bb")) == F.col("band"))  # one group is enough
    return one.join(two, (F.col("band") == F.col("other")) & likely).select("a", "b").distinct()


def _shared_shingles(open_rows: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Rows (id, shared) of the documents that can have a link to another open one.

    Only shingles that another open document has too can lie in an
    intersection.  A copy with too many words of its own is thus ruled out
    alone, without a look at the others of its group.
    """
    each = sets.join(open_rows.select("id").distinct(), "id", "left_semi").select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    counts = each.join(common.select("shingle"), "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("shared"), F.max("n").alias("n"))
    return counts.where(F.col("shared") >= F.col("n") * threshold - 1e-6).select("id", "shared")


def _close_sizes(threshold: float) -> Column:
    """Sets can only reach the threshold when their sizes are close."""
    return F.least("na", "nb") >= F.greatest("na", "nb") * threshold - 1e-6


def _likely(pairs: DataFrame, packed: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose packed signatures may belong to sets as similar as the threshold."""
    one = packed.select(F.col("id").alias("a"), F.col("packed").alias("pa"), F.col("n_shingles").alias("na"))
    two = packed.select(F.col("id").alias("b"), F.col("packed").alias("pb"), F.col("n_shingles").alias("nb"))
    close = _close_sizes(threshold) & (estimate("pa", "pb") >= threshold - MARGIN)
    return pairs.join(one, "a").join(two, "b").where(close).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    union = F.size("sa") + F.size("sb") - F.col("common")
    return both.where(F.col("common") * 100 >= union * round(threshold * 100)).select("a", "b")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 0.85)
