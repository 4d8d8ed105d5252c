"""Removal of passages that repeat, within a text or between texts, by runs of sentences and of words.

Every run of SPAN consecutive sentences is hashed, and so are runs of GRAM
words that begin wherever the words themselves choose, so that a passage is
found in the middle of a sentence as well.  A run that occurs anywhere else
before, in order of document and place, is a repeat.  Repeats that follow each
other as in one earlier document are one stretch.  A stretch is extended word by
word to both sides as far as the first occurrence agrees, and the words it
covers are removed; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.functions.batches import slices
from graphfold.llm.words import PIECE, find_words, hash_words, mix, text_bytes
from graphfold.session import cut_lineage

#: Sentences of a run, and words that a repeated stretch must have to be removed.
SPAN, MIN_WORDS = 2, 25
#: Words of a run that begins within a sentence.  Of the runs that begin at any REACH + 1 words in a row one is
#: hashed, so every passage of GRAM + REACH = MIN_WORDS words holds one, at most REACH words from either end.
GRAM = 13
REACH = MIN_WORDS - GRAM
ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True
CLOSERS = np.zeros(256, bool)
CLOSERS[list(b"\"')]}")] = True
_PLACES = np.random.default_rng(6).integers(0, 2**63, GRAM, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where rows begin, where sentences begin, sentences before each row, and words before each sentence.

    A sentence ends after a word with a full stop, question or exclamation
    mark (and closing quotes or brackets), at a line's end, or with its text.
    """
    raw, rows = text_bytes(texts)
    first, last, before = find_words(raw, rows)
    if not len(first):
        return raw, rows, first, before, first
    final, previous = raw[last - 1], raw[np.maximum(last - 2, first)]
    ends = ENDS[final] | CLOSERS[final] & ENDS[previous]
    lines = np.flatnonzero(raw == 10)
    after = np.searchsorted(lines, last)
    ends[:-1] |= np.searchsorted(lines, first[1:]) > after[:-1]
    opens = np.ones(len(first), bool)
    opens[1:] = ends[:-1]
    opens[before[:-1][before[:-1] < len(first)]] = True
    words = np.flatnonzero(opens)
    return raw, rows, first[words], np.searchsorted(words, before), np.append(words, len(first))


def _chosen(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen runs of GRAM words begin, and their hashes: the least of any REACH + 1 that follow each other."""
    if len(hashes) < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams += hashes[k : k + len(grams)] * _PLACES[k]
    grams = mix(grams)
    least, at = grams[: len(grams) - REACH].copy(), np.arange(len(grams) - REACH)
    for k in range(1, REACH + 1):
        less = grams[k : k + len(least)] < least
        least[less] = grams[k : k + len(least)][less]
        at[less] = np.flatnonzero(less) + k
    ends = np.repeat(before[1:], np.diff(before))[: len(at)]
    at = np.unique(at[np.arange(len(at)) + MIN_WORDS <= ends])
    return at, grams[at]


def _runs_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place, words and hash of every run, and whether the same run stands earlier in its text."""
    raw, rows, _, before, words = find_sentences(texts)
    first, last, words_before = find_words(raw, rows)
    if not len(first):
        return (first,) * 3 + (first.astype(np.uint64), first.astype(bool))
    hashes = hash_words(raw, first, last)
    at, runs = _chosen(hashes, words_before)
    sizes = np.full(len(at), GRAM)
    if len(words) > SPAN:
        place = np.arange(len(first)) - np.repeat(words[:-1], np.diff(words))
        sentences = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _PLACES[0]), words[:-1]))
        spans = np.zeros(len(sentences) - SPAN + 1, np.uint64)
        for k in range(SPAN):
            spans += sentences[k : k + len(spans)] * _PLACES[k]
        row = np.searchsorted(before, np.arange(len(spans)), "right") - 1
        short = words[SPAN:] - words[:-SPAN] < MIN_WORDS  # longer ones hold a run of words
        whole = np.flatnonzero(short & (np.arange(len(spans)) + SPAN <= before[row + 1]))
        at, runs = np.concatenate([at, words[whole]]), np.concatenate([runs, mix(spans[whole])])
        sizes = np.concatenate([sizes, words[whole + SPAN] - words[whole]])
    row = np.searchsorted(words_before, at, "right") - 1
    again = np.ones(len(at), bool)
    again[np.unique(mix(runs + row.astype(np.uint64) * _PLACES[0]), return_index=True)[1]] = False
    return row, at - words_before[row], sizes, runs, again


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each document, without their places."""
    for batch in slices(batches):
        row, _, _, runs, again = _runs_of(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row)), pa.array(runs.view(np.int64)), pa.array(again)], ["doc", "run", "again"])


def _placed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, at, sizes, runs, again = _runs_of(batch.column("text"))
        doc, digest = (batch.column(c).take(pa.array(row)) for c in ("doc", "digest"))
        yield pa.RecordBatch.from_arrays(
            [doc, digest, pa.array(at.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(runs.view(np.int64)), pa.array(again)],
            ["doc", "digest", "place", "size", "run", "again"],
        )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the repeated runs of a document that touch each other, here and in the document where they stand first."""
    for batch in batches:
        lists = batch.column("matches")
        row = pc.list_parent_indices(lists).to_numpy()
        place, size, origin, o_digest, o_place = (pc.struct_field(lists.flatten(), c).to_numpy().astype(np.int64) for c in ("place", "size", "origin", "o_digest", "o_place"))
        shift = place - o_place
        order = np.lexsort((place, shift, o_digest, origin, row))
        row, place, size, origin, o_digest, shift = (x[order] for x in (row, place, size, origin, o_digest, shift))
        other = np.ones(len(row), bool)
        other[1:] = (np.diff(row) != 0) | (np.diff(shift) != 0) | (origin[1:] != origin[:-1]) | (o_digest[1:] != o_digest[:-1])
        lift = np.cumsum(other) << 32  # keeps the ends of one group below those of the next
        ends = np.maximum.accumulate(place + size + lift) - lift
        opens = other.copy()
        opens[1:] |= place[1:] > ends[:-1]
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(row)) - 1
        doc, digest = (batch.column(c).take(pa.array(row[start])) for c in ("doc", "digest"))
        numbers = (place[start], ends[end] - place[start], place[start] - shift[start])
        yield pa.RecordBatch.from_arrays(
            [doc, digest, *(pa.array(x.astype(np.int32)) for x in numbers), pa.array(origin[start]), pa.array(o_digest[start])],
            ["doc", "digest", "place", "size", "o_place", "origin", "o_digest"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one, which makes shuffles of them a fraction of the size."""
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.binary())
        packed = [pa.compress(t.as_buffer(), "zstd", asbytes=True) if t.is_valid else None for t in texts]
        columns = [batch.column(c) for c in ("doc_id", "doc", "digest")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary()), pc.binary_length(texts).cast(pa.int64())], ["doc_id", "doc", "digest", "packed", "n_bytes"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the texts that _pack compressed, of at most PIECE bytes of text or one row."""
    for batch in batches:
        sizes = pc.fill_null(batch.column("n_bytes"), 0).to_numpy()
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE, "right")))
            part = batch.slice(at, to - at)
            texts = [pa.decompress(t.as_buffer(), int(n), "zstd", asbytes=True) if t.is_valid else None for t, n in zip(part.column("packed"), sizes[at:to])]
            yield part.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))
            at = to


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the words before each text."""
    raw, rows = text_bytes(texts)
    first, last, before = find_words(raw, rows)
    return hash_words(raw, first, last) if len(first) else np.empty(0, np.uint64), before


def _beside(hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each stretch of a text the REACH words before it, nearest first, and the REACH words after it; 0 is outside."""
    steps = np.arange(REACH)
    places = np.hstack([at[:, None] - 1 - steps, (at + sizes)[:, None] + steps])
    inside = (places >= 0) & (places < len(hashes))
    return np.where(inside, hashes[np.where(inside, places, 0)] | np.uint64(1), np.uint64(0))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpack(batches):
        hashes, before = _word_hashes(batch.column("text"))
        for k, asked in enumerate(batch.column("asked")):
            at, sizes = (asked.values.field(c) for c in ("o_place", "size"))
            beside = _beside(hashes[before[k] : before[k + 1]], at.to_numpy().astype(np.int64), sizes.to_numpy())
            for a in range(0, len(at), 1 << 14):
                part = beside[a : a + (1 << 14)]
                text = [pa.repeat(batch.column(c)[k], len(part)) for c in ("doc", "digest")]
                yield pa.RecordBatch.from_arrays([*text, at.slice(a, len(part)), sizes.slice(a, len(part)), pa.array([x.tobytes() for x in part], pa.binary())], ["origin", "o_digest", "o_place", "size", "beside"])


def _covered(hashes: np.ndarray, repeats: pa.StructArray) -> np.ndarray:
    """Which words of a text its repeats cover, once extended, in stretches of MIN_WORDS or more."""
    at, sizes = repeats.field("place").to_numpy().astype(np.int64), repeats.field("size").to_numpy()
    there = np.frombuffer(b"".join(repeats.field("beside").to_pylist()), np.uint64).reshape(-1, 2, REACH)
    same = (_beside(hashes, at, sizes).reshape(there.shape) == there) & (there != 0)
    more = np.logical_and.accumulate(same, 2).sum(2)
    edges = np.bincount(at - more[:, 0], minlength=len(hashes) + 1) - np.bincount(at + sizes + more[:, 1], minlength=len(hashes) + 1)
    covered = np.cumsum(edges)[:-1] > 0
    bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    for a, b in zip(bounds[::2], bounds[1::2]):
        covered[a:b] = b - a >= MIN_WORDS
    return covered


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpack(batches):
        raw, rows, _, before, words = find_sentences(batch.column("text"))
        first, _, words_before = find_words(raw, rows)
        hashes, _ = _word_hashes(batch.column("text"))
        texts, gone = [], []
        for k, repeats in enumerate(batch.column("repeats")):
            begin, end = words_before[k], words_before[k + 1]
            at, kept, removed = rows[k], [], 0
            if repeats.is_valid:
                covered = _covered(hashes[begin:end], repeats.values)
                edges = begin + np.flatnonzero(np.diff(covered, prepend=False, append=False))
                for a, b in zip(edges[::2], edges[1::2]):
                    kept.append(raw[at : first[a]])
                    at = first[b] if b < end else rows[k + 1]
                if len(edges):
                    removed = int(np.logical_and.reduceat(covered, words[before[k] : before[k + 1]] - begin).sum())
            kept.append(raw[at : rows[k + 1]])
            texts.append(b"".join(p.tobytes() for p in kept).decode())
            gone.append(removed)
        valid = batch.column("text").is_valid()
        text = pa.array(texts, pa.string(), mask=~np.array(valid))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, pa.array(np.diff(before).astype(np.int64)), pa.array(gone, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, n_sentences, n_removed): every text without the passages that stand somewhere before.

    docs has doc_id and text; other columns are not read.  Order is that of
    doc_id (null first), then of the place in the text.  Only repeated
    stretches with at least MIN_WORDS words are removed, so set phrases stay;
    n_removed counts the sentences that went whole.  Where the first occurrence
    of a run breaks off before a later one does, up to REACH words at that edge
    of a passage may stay.  Rows that share a doc_id
    are not compared with each other; a null text stays null.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "text", F.xxhash64("text").alias("digest"))
    runs = docs.select("doc", "text").mapInArrow(_runs, "doc long, run long, again boolean")
    ends = runs.groupBy("run").agg(F.min("doc").alias("origin"), F.max("doc").alias("last"), F.max("again").alias("twice"))
    repeated = cut_lineage(ends.where("origin < last or twice").select("run", "origin"))
    placed = docs.drop("doc_id").mapInArrow(_placed_runs, "doc long, digest long, place int, size int, run long, again boolean")  # quicker to find twice than to store
    found = cut_lineage(placed.join(repeated, "run"))
    first = (F.col("doc") == F.col("origin")) & ~F.col("again")
    firsts = found.where(first).groupBy("run").agg(F.min(F.struct("digest", "place")).alias("o")).select("run", F.col("o.digest").alias("o_digest"), F.col("o.place").alias("o_place"))
    matches = found.where(~first).join(firsts, "run").groupBy("doc", "digest").agg(F.collect_set(F.struct("place", "size", "origin", "o_digest", "o_place")).alias("matches"))
    stretches = cut_lineage(matches.mapInArrow(_stretches, "doc long, digest long, place int, size int, o_place int, origin long, o_digest long"))

    packed = docs.mapInArrow(_pack, "doc_id long, doc long, digest long, packed binary, n_bytes long")
    there = ["origin", "o_digest", "o_place", "size"]
    asked = stretches.select(there).distinct().groupBy(F.col("origin").alias("doc"), F.col("o_digest").alias("digest")).agg(F.collect_list(F.struct("o_place", "size")).alias("asked"))
    beside = packed.join(asked, ["doc", "digest"]).select("doc", "digest", "packed", "n_bytes", "asked").mapInArrow(_surroundings, "origin long, o_digest long, o_place int, size int, beside binary")
    extended = stretches.join(cut_lineage(beside).dropDuplicates(there), there)
    repeats = extended.groupBy("doc", "digest").agg(F.collect_set(F.struct("place", "size", "beside")).alias("repeats"))
    marked = packed.join(repeats, ["doc", "digest"], "left").select("doc_id", "packed", "n_bytes", "repeats")
    return marked.mapInArrow(_without, "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated passages."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
