"""Phrases whose words stand together far more often than apart, per language.

All phrases of one to four words are counted over the whole corpus in two
passes.  The first deals the 64-bit hashes of the phrases to partitions by
their leading bits and counts them there.  A Misra-Gries summary whose capacity
exceeds the partition's phrases divided by the least count asked for finds the
few that can reach it, and only these get exact counters.  With each goes the
tag of one text that holds it.  Phrases and tags become a bit map of bounded
size.  The second pass reads the words of a phrase only in texts with its tag,
so that a phrase is passed on a few times and not once by every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphfold.llm.packing import ragged
from graphfold.functions.batches import slices
from graphfold.llm.words import LOWER, find_words, hash_words, mix, text_bytes
from graphfold.session import cut_lineage

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase goes where a longer one holds it in this share of its places.
COVERED_PERCENT = 80
UNKNOWN = "und"
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
PLAIN = np.where(BREAKS, 32, LOWER).astype(np.uint8)
#: Bytes of text whose phrases are found at once; the arrays made for them take about 100 times as much.
PIECE = 1 << 19
#: Phrases a task holds before it passes them on, and in one row of what it passes on.
HELD, IN_ROW = 1 << 21, 1024
#: Bytes of text for each partition of counts.
PARTITION_BYTES = 1 << 22
#: The bit map takes 64 MB at most; with more survivors it only lets more phrases through to the second pass.
MOST_BITS = 29


class Phrases:
    """The words of a stretch of texts and the hashes of its phrases, which never run over a break or the end of a text."""

    def __init__(self, raw: np.ndarray, rows: np.ndarray, langs: np.ndarray, tags: np.ndarray):
        self.plain = PLAIN[raw]
        self.first, self.last, before = find_words(self.plain, rows)
        self.sizes = np.diff(before)  # words of each row
        row = np.repeat(np.arange(len(langs)), self.sizes)
        piece = np.cumsum(BREAKS[raw])[self.first] + row if len(self.first) else row
        words = mix(hash_words(self.plain, self.first, self.last) + langs[row]) if len(row) else np.empty(0, np.uint64)
        hashes, starts, lengths = [words], [np.arange(len(words))], [np.ones(len(words), np.int8)]
        run = words
        for n in range(2, min(LONGEST, len(words)) + 1):
            run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1 :])
            whole = np.flatnonzero(piece[n - 1 :] == piece[: len(run)])
            hashes.append(run[whole])
            starts.append(whole)
            lengths.append(np.full(len(whole), n, np.int8))
        self.hashes, self.starts, self.lengths = map(np.concatenate, (hashes, starts, lengths))
        self.row = row
        self.tags = tags[row][self.starts]

    def texts(self, which: np.ndarray) -> pa.Array:
        """The chosen phrases, their words parted by one space."""
        sizes = self.last - self.first + 1
        at = ragged(self.first, sizes)
        spaced = self.plain[np.minimum(at, len(self.plain) - 1)]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        spaced[edges[1:] - 1] = 32
        begin = edges[self.starts[which]]
        lengths = edges[self.starts[which] + self.lengths[which]] - 1 - begin
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        data = spaced[ragged(begin, lengths)]
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _lang_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, list[str]]]:
    """The phrases of all texts, some MB of text at a time, with the language of each row; a long text is cut at breaks."""
    for batch in slices(batches, most=PIECE):
        raw, rows = text_bytes(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        hashes = np.array([_lang_hash(lang) for lang in langs], np.uint64)
        tags = batch.column("tag").to_numpy().astype(np.uint16)
        if batch.num_rows > 1 or len(raw) <= PIECE:
            yield Phrases(raw, rows, hashes, tags), langs
            continue
        cuts = np.flatnonzero(BREAKS[raw]) + 1
        at = 0
        while at < len(raw):
            k = np.searchsorted(cuts, at + PIECE, "right")
            to = cuts[k - 1] if k and cuts[k - 1] > at else cuts[k] if k < len(cuts) else len(raw)
            to = len(raw) if len(raw) - at <= PIECE else int(to)
            yield Phrases(raw[at:to], np.array([0, to - at]), hashes, tags), langs
            at = to


def tagged(hashes: np.ndarray, tags: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Hashes whose leading bits, the bucket, gave way to as many bits of a tag at the end."""
    return hashes << np.uint64(bucket_bits) | (tags & np.uint16((1 << bucket_bits) - 1))


def slots(keys: np.ndarray, slice_bits: int) -> np.ndarray:
    """The place of each tagged hash in its bucket's slice of the bit map."""
    return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - slice_bits)


def summarise(bucket_bits: int):
    """Arrow function: texts to rows (bucket, keys, counts) of tagged hashes.

    No hash stands twice in a row.  Keys counted once come first; counts holds
    those of the others.
    """
    def rows_of(hashes: np.ndarray, tags: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=hashes[0] ^ np.uint64(1)))
        counts = np.minimum(np.diff(starts, append=len(hashes)), 2**32 - 1).astype(np.uint32)
        hashes = hashes[starts]
        keys = tagged(hashes, tags[order[starts]], bucket_bits)
        edges = np.searchsorted(hashes, np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits))
        buckets, packed, more = [], [], []
        for bucket, (a, b) in enumerate(zip(edges, [*edges[1:], len(hashes)])):
            for at in range(a, b, IN_ROW):
                key, count = keys[at : min(b, at + IN_ROW)], counts[at : min(b, at + IN_ROW)]
                often = count > 1
                buckets.append(bucket)
                packed.append(np.concatenate([key[~often], key[often]]).tobytes())
                more.append(count[often].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(packed, pa.binary()), pa.array(more, pa.binary())], ["bucket", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for phrases, _ in read_phrases(batches):
            held.append((phrases.hashes, phrases.tags))
            size += len(phrases.hashes)
            if size >= HELD:
                yield from rows_of(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield from rows_of(*map(np.concatenate, zip(*held)))

    return run


class MisraGries:
    """Counters of the frequent keys of one partition.

    Where there are more keys than capacity, all counters fall by the
    largest that does not fit.  This takes more than capacity times that
    number from the mass, so all falls together stay below mass / capacity.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.fallen = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, HELD // 2):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1 if len(keys) else 0))
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(keys) > self.capacity:
            fall = np.partition(counts, len(keys) - self.capacity - 1)[len(keys) - self.capacity - 1]
            keys, counts = keys[counts > fall], counts[counts > fall] - fall
            self.fallen += int(fall)
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """Every key that was counted least times or more, and perhaps others."""
        self.merge()
        return self.keys[self.counts + self.fallen >= least]


def survivors(least: int, bucket_bits: int, slice_bits: int):
    """Arrow function: rows of summarise, sorted by bucket, to (bucket, bits, hashes, counts).

    hashes and counts hold every phrase found least times or more; bits has a
    bit set for each of them with the tag of one of its texts.
    """
    shift = np.uint64(bucket_bits)

    def unpack(keys: bytes, more: bytes) -> tuple[np.ndarray, np.ndarray]:
        keys, more = np.frombuffer(keys, np.uint64), np.frombuffer(more, np.uint32)
        return keys, np.concatenate([np.ones(len(keys) - len(more), np.int64), more.astype(np.int64)])

    def finish(bucket: int, rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        mass = sum(int(unpack(*row)[1].sum()) for row in rows)
        summary = MisraGries(2 * mass // least + 1)
        for row in rows:
            keys, counts = unpack(*row)
            summary.add(keys >> shift, counts)
        often = summary.frequent(least)
        total, tag = np.zeros(len(often) + 1, np.int64), np.zeros(len(often) + 1, np.uint64)
        known = np.append(often, np.uint64(2**64 - 1))
        for row in rows:
            keys, counts = unpack(*row)
            where = np.searchsorted(often, keys >> shift)
            hit = known[where] == keys >> shift
            total[where[hit]] += counts[hit]
            tag[where[hit]] = keys[hit]
        enough = np.flatnonzero(total >= least)
        bits = np.zeros(1 << slice_bits, bool)
        bits[slots(tag[enough], slice_bits)] = True
        hashes = known[enough] | np.uint64(bucket << 64 - bucket_bits)
        ends = pa.array([0, len(enough)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary()),
             pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(total[enough]))],
            ["bucket", "bits", "hashes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and rows:
                    yield finish(current, rows)
                    rows = []
                current = bucket
                rows.append(row)
        if rows:
            yield finish(current, rows)

    return run


def name_survivors(bit_map, bucket_bits: int, total_bits: int):
    """Arrow function: texts to rows (hash, lang, phrase, words, n) of phrases in the bit map; phrase is null where n counts all words of lang."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bit_map.value, np.uint8)
        slice_bits = total_bits - bucket_bits
        names = ["hash", "lang", "phrase", "words", "n"]
        words: dict[str, int] = {}
        for phrases, langs in read_phrases(batches):
            for lang, size in zip(langs, phrases.sizes.tolist()):
                words[lang] = words.get(lang, 0) + size
            at = phrases.hashes >> np.uint64(64 - bucket_bits) << np.uint64(slice_bits)
            at |= slots(tagged(phrases.hashes, phrases.tags, bucket_bits), slice_bits)
            through = np.flatnonzero(bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1)
            hashes, first = np.unique(phrases.hashes[through], return_index=True)
            if not len(hashes):
                continue
            which = through[first]
            lang = pa.array(langs, pa.string()).take(pa.array(phrases.row[phrases.starts[which]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), lang, phrases.texts(which).cast(pa.string()), pa.array(phrases.lengths[which].astype(np.int32)),
                 pa.nulls(len(which), pa.int64())], names)
        if words:
            none = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(none, pa.int64()), pa.array(list(words), pa.string()), pa.nulls(none, pa.string()), pa.nulls(none, pa.int32()),
                 pa.array(list(words.values()), pa.int64())], names)

    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, key: str = "text") -> DataFrame:
    """Rows (lang, phrase, words, n): every phrase of one to four words found least times or more in a language.

    A row with phrase null holds the number of all words of the language.
    The column key tells the texts apart; with copies of many texts, one that
    differs between copies saves work.
    """
    spark = docs.sparkSession
    tag = F.xxhash64(key).bitwiseAND(0xFFFF).cast("int").alias("tag")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text", tag)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(16, max(2, (size // PARTITION_BYTES).bit_length()))
    total_bits = min(MOST_BITS, max(bucket_bits + 3, (size * 16 // least).bit_length()))
    parts = texts.mapInArrow(summarise(bucket_bits), "bucket int, keys binary, counts binary")
    parts = parts.repartition(1 << bucket_bits, "bucket").sortWithinPartitions("bucket")
    found = cut_lineage(parts.mapInArrow(
        survivors(least, bucket_bits, total_bits - bucket_bits), "bucket int, bits binary, hashes array<bigint>, counts array<bigint>"))
    bit_map = bytearray(1 << total_bits >> 3)
    part = len(bit_map) >> bucket_bits
    for bucket, bits in found.select("bucket", "bits").collect():
        bit_map[bucket * part : (bucket + 1) * part] = bits
    named = cut_lineage(texts.mapInArrow(
        name_survivors(spark.sparkContext.broadcast(bytes(bit_map)), bucket_bits, total_bits), "hash bigint, lang string, phrase string, words int, n bigint"))
    counts = found.select(F.inline(F.arrays_zip(F.col("hashes").alias("hash"), F.col("counts").alias("n"))))
    phrases = named.where("phrase is not null").drop("n").dropDuplicates(["hash"]).join(counts, "hash")
    words = named.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return phrases.select("lang", "phrase", "words", "n").unionByName(words, allowMissingColumns=True)


def _whole(column: str | Column) -> Column:
    """A count as a decimal, whose products stay exact."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(18,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, key: str = "text") -> DataFrame:
    """The phrases of two to four words that belong together most, ranked per language.

    docs: text and lang (null text: empty, null lang: "und"), and key, a column
    that tells the texts apart (see frequent_phrases); others are not read.  Words are parted by spaces and tabs, their A to Z in lower
    case; phrases end at . , ; : ! ? and line ends.  a counts a phrase found
    least times or more.  Cut in two, its parts are found l and r times, and
    2,000,000 a / (l + r), rounded down, is its score at the cut where this is
    lowest (the first of equal ones).  A phrase goes if a longer one that
    holds it is found in 80 % of its places or more.  Returned are, per lang,
    the first top rows by score, a and phrase: lang, rank, phrase, a, l, r,
    n (all words of the lang) and score.  An empty table gives no rows.
    """
    found = cut_lineage(frequent_phrases(docs, least, key))
    counts = found.where("phrase is not null")
    several = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = several.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.lit(LONGEST)), " ").alias("right"))
    part = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(part, ["lang", "left"]).join(part.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    cuts = cuts.withColumns({"_twice": _whole("a") * F.lit(2_000_000).cast("decimal(7,0)"), "_parts": _whole("l") + _whole("r")})
    cuts = cuts.withColumn("score", F.expr("_twice div _parts"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = several.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    within = within.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    within = within.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))

    kept = lowest.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_whole("longer") * 100 < _whole("a") * COVERED_PERCENT))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = found.where("phrase is null").select("lang", F.col("n").alias("n"))
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"), key="doc_id")
