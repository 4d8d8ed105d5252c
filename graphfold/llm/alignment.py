"""How the tokens of two tokenizers line up over the same text.

Wherever a token of each ends at the same byte, a group of tokens is closed.
A long text is cut into chunks by bytes, wherever the cuts fall, and every
chunk becomes a fragment: tokens that belong to a group begun before it, the
groups closed within it, and tokens whose group is still open.  Putting two
neighbouring fragments together gives a fragment again and does not depend on
the order in which it is done, so Spark tasks put a document together as a
tree.

The first tokenizer (A) is byte-level, given as a table of ranks; the second
(B) is a sentencepiece model, which puts a space before the text.  So does A
here, and both cover the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.functions.batches import slices
from graphfold.session import cut_lineage

#: How tokenizer A parts a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a chunk; texts up to this size are one.
CHUNK = 1 << 18
#: Fragments that one task puts together at a time.
FAN = 8
#: Bytes of text tokenised at once.
AT_ONCE = 1 << 19
#: Pairs whose counts every task may hold (17 bytes each); beyond that, pairs are joined.
MOST_PAIRS = 1 << 23
#: Pairs that a task holds while it counts them.
HELD_PAIRS = 1 << 22
COUNTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
CHUNKS = "doc_id long, version long, copies long, place long, text string, begin long, end long"
FRAGMENT = (
    "doc_id long, version long, copies long, place long, valid boolean, cut boolean, head_a binary, head_b binary, tail_a binary, tail_b binary, "
    "n_a long, n_b long, n_groups long, n_links long, closed binary, pairs binary, times binary")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


class Tokenizers:
    """Both tokenizers, with the bytes and the decimal text of each of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = np.empty(max(table.values()) + 1, object)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.bytes_b = np.empty(self.b.vocab_size(), object)
        for i in range(len(self.bytes_b)):
            piece = self.b.id_to_piece(i)
            self.bytes_b[i] = bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.sizes_a = np.array([len(x or b"") for x in self.bytes_a])
        self.sizes_b = np.array([len(x) for x in self.bytes_b])
        count = max(len(self.bytes_a), len(self.bytes_b))
        #: An id followed by a comma, a bar or a semicolon.
        self.written = [np.array([b"%d%c" % (i, end) for i in range(count)], object) for end in b",|;"]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """The ids of each text, and whether the tokens of both spell it."""
        a = [np.array(self.a.encode_ordinary(" " + text), np.int64) for text in texts]
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        spelt = []
        for text, x, y in zip(texts, a, b):
            whole = b" " + text.encode()
            spelt.append(b"".join(self.bytes_a[x]) == whole and b"".join(self.bytes_b[y]) == whole)
        return a, b, spelt


@lru_cache(1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """Tasks that share a Python process share the tokenizers."""
    return Tokenizers(ranks, model)


@dataclass
class Fragment:
    """The aligned tokens of a stretch of a document.

    With cut false no group begins here, and all tokens are in head.  Else
    head ends a group begun before, tail begins one that ends later, and
    closed, pairs and times tell of the groups between: their ids as text,
    the distinct pairs of linked ids (A * 2^32 + B), and how often each is linked.
    """

    valid: bool
    cut: bool
    head: tuple[np.ndarray, np.ndarray]
    tail: tuple[np.ndarray, np.ndarray]
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    closed: bytes
    pairs: np.ndarray
    times: np.ndarray


NO_IDS = np.empty(0, np.int64)
NONE = (NO_IDS, NO_IDS)
#: The end of a text: no tokens, but the group before it closes.
END = Fragment(True, True, NONE, NONE, 0, 0, 0, 0, b"", NO_IDS, NO_IDS)


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def fragment(both: Tokenizers, a: np.ndarray, b: np.ndarray, from_a: int = 0, from_b: int = 0, valid: bool = True, complete: bool = False) -> Fragment:
    """The fragment of tokens a and b, whose first ones start at the bytes from_a and from_b.

    complete says that a group ends after the last tokens, as at the end of a text.
    """
    if not valid or not len(a) + len(b):
        return Fragment(valid, False, NONE, NONE, 0, 0, 0, 0, b"", NO_IDS, NO_IDS)
    sizes_a, sizes_b = both.sizes_a[a], both.sizes_b[b]
    starts_a, starts_b = from_a + starts_of(sizes_a), from_b + starts_of(sizes_b)
    common = np.intersect1d(starts_a, starts_b, assume_unique=True)
    if not len(common):
        return Fragment(True, False, (a, b), NONE, 0, 0, 0, 0, b"", NO_IDS, NO_IDS)
    at_a, at_b = np.searchsorted(starts_a, common), np.searchsorted(starts_b, common)
    if complete:
        at_a, at_b = np.append(at_a, len(a)), np.append(at_b, len(b))
    head, tail = (a[: at_a[0]], b[: at_b[0]]), (a[at_a[-1] :], b[at_b[-1] :])
    inner_a, inner_b = slice(at_a[0], at_a[-1]), slice(at_b[0], at_b[-1])
    a, b, starts_a, starts_b = a[inner_a], b[inner_b], starts_a[inner_a], starts_b[inner_b]
    at_a, at_b = at_a - at_a[0], at_b - at_b[0]
    groups = len(at_a) - 1

    links = np.union1d(starts_a, starts_b)  # a pair overlaps from where the later of both starts
    linked = a[np.searchsorted(starts_a, links, "right") - 1] << 32 | b[np.searchsorted(starts_b, links, "right") - 1]
    pairs, times = np.unique(linked, return_counts=True)

    text = np.empty(len(a) + len(b), object)  # of each group its A ids, then its B ids
    group_a, group_b = np.repeat(np.arange(groups), np.diff(at_a)), np.repeat(np.arange(groups), np.diff(at_b))
    comma, bar, semicolon = both.written
    written_a, written_b = comma[a], comma[b]
    written_a[at_a[1:] - 1] = bar[a[at_a[1:] - 1]]
    written_b[at_b[1:] - 1] = semicolon[b[at_b[1:] - 1]]
    text[np.arange(len(a)) + at_b[group_a]] = written_a
    text[np.arange(len(b)) + at_a[group_b + 1]] = written_b
    return Fragment(True, True, head, tail, len(a), len(b), groups, len(links), b"".join(text), pairs, times)


def _add_pairs(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of several lists with the sum of their times."""
    pairs, where = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate([t for _, t in parts]), len(pairs)).astype(np.int64)


def combine(both: Tokenizers, parts: list[Fragment]) -> Fragment:
    """Neighbouring fragments as one; combine([combine([x, y]), z]) equals combine([x, combine([y, z])])."""
    head, open_ = [NONE], [NONE]
    cut, closed = False, []
    for part in parts:
        (open_ if cut else head).append(part.head)
        if part.cut:
            if cut:  # a group begun in an earlier part ends here
                a, b = (np.concatenate(x) for x in zip(*open_))
                closed.append(fragment(both, a, b, complete=True))
            cut, open_ = True, [part.tail]
            closed.append(part)
    joined = [tuple(np.concatenate(x) for x in zip(*ends)) for ends in (head, open_)]
    pairs, times = _add_pairs([(p.pairs, p.times) for p in closed] or [NONE])
    sums = [sum(getattr(p, name) for p in closed) for name in ("n_a", "n_b", "n_groups", "n_links")]
    return Fragment(all(p.valid for p in parts), cut, *joined, *sums, b"".join(p.closed for p in closed), pairs, times)


def fragment_batch(rows: list[tuple[tuple, int, Fragment]]) -> pa.RecordBatch:
    """Fragments with their document (doc_id, version, copies) and place as a record batch of FRAGMENT."""
    rows = [
        (*key, place, f.valid, f.cut, *(x.tobytes() for x in (*f.head, *f.tail)), f.n_a, f.n_b, f.n_groups, f.n_links, f.closed, f.pairs.tobytes(), f.times.tobytes())
        for key, place, f in rows]
    return _batch(rows, [pa.int64()] * 4 + [pa.bool_()] * 2 + [pa.binary()] * 4 + [pa.int64()] * 4 + [pa.binary()] * 3, FRAGMENT)


def _batch(rows: list[tuple], kinds: list[pa.DataType], schema: str) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names)


def from_row(row: dict) -> Fragment:
    ids = {k: np.frombuffer(row[k], np.int64) for k in ("head_a", "head_b", "tail_a", "tail_b", "pairs", "times")}
    return Fragment(
        row["valid"], row["cut"], (ids["head_a"], ids["head_b"]), (ids["tail_a"], ids["tail_b"]),
        row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["closed"], ids["pairs"], ids["times"])


def aligned_batch(rows: list[tuple[int, Fragment]]) -> pa.RecordBatch:
    """Whole documents as a record batch of ALIGNED; without tokens all is zero and empty."""
    out = []
    for doc_id, f in rows:
        if not f.valid or not f.n_groups:
            out.append((doc_id, 0, 0, 0, 0, "", b"", b""))
            continue
        digest = hashlib.sha256(memoryview(f.closed)[:-1]).hexdigest()
        out.append((doc_id, f.n_a, f.n_b, f.n_groups, f.n_links, digest, f.pairs.tobytes(), f.times.astype(np.int32).tobytes()))
    return _batch(out, [pa.int64()] * 5 + [pa.string()] + [pa.binary()] * 2, ALIGNED)


def chunks(text: str, size: int = CHUNK) -> Iterator[tuple[str, int, int]]:
    """Chunks (context, begin, end): the bytes begin..end of a space and the context.

    Together they cover the bytes of a space and the text.  A context reaches
    to the nearest places where both tokenizers part the text anyway: a space
    after a character that is none, unless the text ends with it.  Where the next ones around a cut lie more
    than a chunk apart, the cut moves to the later one.
    """
    whole = b" " + text.encode()

    def parted(at: int, step: int) -> int:
        """The first such place from at on, or the last one up to it."""
        while 0 < at < len(whole) and not (whole[at] == 32 and 32 < whole[at - 1] < 127 and at + 1 < len(whole)):
            at = whole.find(b" ", at + 1) if step > 0 else whole.rfind(b" ", 0, at)
            at = len(whole) if at < 0 else at
        return min(at, len(whole))

    begin = left = 0
    while begin < len(whole):
        end = min(begin + size, len(whole))
        before, right = parted(end, -1), parted(end, 1)
        if right - before > size:
            end = before = right
        yield whole[left + 1 : right].decode(), begin - left, end - left
        begin, left = end, before


def chunk_fragment(both: Tokenizers, a: np.ndarray, b: np.ndarray, spelt: bool, begin: int, end: int) -> Fragment:
    """The fragment of the tokens that start in the bytes begin..end of their context."""
    starts_a, starts_b = starts_of(both.sizes_a[a]), starts_of(both.sizes_b[b])
    (from_a, to_a), (from_b, to_b) = np.searchsorted(starts_a, [begin, end]), np.searchsorted(starts_b, [begin, end])
    first_a, first_b = (int(s[k]) if k < len(s) else 0 for s, k in ((starts_a, from_a), (starts_b, from_b)))
    return fragment(both, a[from_a:to_a], b[from_b:to_b], first_a, first_b, spelt)


def _align_short(both):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=AT_ONCE):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = zip(texts, *tokenizers(*both.value).encode(texts))
            yield aligned_batch([
                (doc_id, fragment(tokenizers(*both.value), a, b, valid=spelt and text != "", complete=True))
                for doc_id, (text, a, b, spelt) in zip(batch.column("doc_id").to_pylist(), tokens)])

    return run


def _cut_long(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1):
            row = batch.to_pylist()[0]
            for place, chunk in enumerate(chunks(row["text"], size)):
                yield _batch([(row["doc_id"], row["version"], row["copies"], place, *chunk)], [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 2, CHUNKS)

    return run


def _align_chunks(both):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=AT_ONCE):
            rows = batch.to_pylist()
            tokens = zip(*tokenizers(*both.value).encode([r["text"] for r in rows]))
            yield fragment_batch([
                ((r["doc_id"], r["version"], r["copies"]), r["place"], chunk_fragment(tokenizers(*both.value), *t, r["begin"], r["end"]))
                for r, t in zip(rows, tokens)])

    return run


def _combine_rows(both):
    """Arrow function: the neighbouring fragments of one document to one fragment."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        key = tuple(rows[0][k] for k in ("doc_id", "version", "copies"))
        return pa.Table.from_batches([fragment_batch([(key, rows[0]["place"] // FAN, combine(tokenizers(*both.value), [from_row(r) for r in rows]))])])

    return run


def _close(both):
    """Arrow function: the one fragment of each document to as many finished rows as the document has copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield aligned_batch([(row["doc_id"], combine(tokenizers(*both.value), [from_row(row), END]))] * row["copies"])

    return run


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, size: int = CHUNK) -> DataFrame:
    """One row of ALIGNED for every row of docs (doc_id, text): its tokens, groups, links and distinct linked pairs.

    Texts of more than size bytes are cut into chunks, which are dealt to all
    tasks and put together again FAN at a time.
    """
    both = docs.sparkSession.sparkContext.broadcast((ranks, model))
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > size
    short = docs.where(~is_long).mapInArrow(_align_short(both), ALIGNED)
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    if longest <= size:
        return short
    distinct = docs.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("version", F.xxhash64("text"))
    cut = distinct.mapInArrow(_cut_long(size), CHUNKS).repartition("doc_id", "version", "place")
    parts = cut.mapInArrow(_align_chunks(both), FRAGMENT)
    left = longest // size + 2
    while left > 1:
        parts = parts.groupBy("doc_id", "version", F.floor(F.col("place") / FAN)).applyInArrow(_combine_rows(both), FRAGMENT)
        left = -(-left // FAN)
    return short.unionByName(parts.mapInArrow(_close(both), ALIGNED))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each pair is linked, some million pairs at a time."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    held, size = [], 0
    for batch in batches:
        held += [np.frombuffer(pairs, np.int64) for pairs in batch.column("pairs").to_pylist()]
        size = sum(map(len, held))
        if size > HELD_PAIRS:
            yield counted(held)
            held = []
    if held:
        yield counted(held)


def _score_with(table):
    """Arrow function: aligned rows to results, with the pair counts held by the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = (np.frombuffer(x, kind) for x, kind in zip(table.value, (np.int64, np.int64, bool)))
        for batch in batches:
            sums = []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                at, times = np.searchsorted(known, np.frombuffer(pairs, np.int64)), np.frombuffer(times, np.int32).astype(np.int64)
                sums.append((int(times[best[at]].sum()), int(times @ counts[at])))
            added = [pa.array([s[k] for s in sums], pa.int64()) for k in range(2)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in COUNTS), *added], [*COUNTS, "n_best", "count_sum"])

    return run


def _each_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, pairs, times in zip(*(batch.column(c).to_pylist() for c in ("row", "pairs", "times"))):
            pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row)), pa.array(pairs), pa.array(times)], ["row", "pair", "times"])


def token_alignment(docs: DataFrame, ranks: bytes, model: bytes, size: int = CHUNK, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual that is.

    docs: doc_id and text; other columns are not read, and repeated rows stay
    repeated.  ranks and model are the files of the tokenizers.  Per row:

      n_a, n_b       tokens of each
      n_groups       groups, closed wherever a token of each ends at one byte
      n_links        pairs of tokens that share a byte
      n_best         links whose pair of ids is linked in as many documents as any pair with that A id
      count_sum      over all links, the documents in which their pair is linked
      groups_sha256  of the groups' ids, written "a1,a2|b1;a3|b2,b3"

    Texts that are null, empty, or not spelt by the tokens of both have none:
    all counts are 0 and groups_sha256 is ''.
    """
    aligned = cut_lineage(align_documents(docs, ranks, model, size))
    counts = cut_lineage(aligned.select("pairs").mapInArrow(_pair_counts, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")))
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    if counts.count() <= most_pairs:
        table = counts.toArrow().sort_by("pair")
        table = tuple(c.to_numpy().tobytes() for c in table.columns)
        return aligned.mapInArrow(_score_with(docs.sparkSession.sparkContext.broadcast(table)), RESULT)
    rows = aligned.withColumn("row", F.monotonically_increasing_id())  # the same each time, for aligned is stored
    links = rows.select("row", "pairs", "times").mapInArrow(_each_pair, "row long, pair long, times int").join(counts, "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(*COUNTS, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of byte_bpe_50k and piece_bpe_32k, from the folder TOKENIZER_DIR, in all documents."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return token_alignment(spark.read.parquet(f"{folder}/documents.parquet"), *files)
