"""Packing tokenised documents into training sequences with related neighbours.

Documents are tokenised once, and the documents that hold each token are
counted over the whole corpus.  Documents are then sorted by their strongest
tokens, so that related ones meet from anywhere in the corpus, and gathered
into shards of bounded size in that order.  Each shard has an inverted index
with the corpus's BM25 weights.  A seed document asks it for
the unused documents most like it, and these fill the seed's window; the last
one is cut where the window ends, and what is left of it is the next seed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from graphfold.functions.batches import slices
from graphfold.llm.words import LOWER, find_words, hash_words, text_bytes
from graphfold.session import cut_lineage

WINDOW = 4096
END_ID = 2
#: Tokens of a shard, after which it is packed; a longer document is a shard of its own.
SHARD_TOKENS = 1 << 20
#: Words whose ids a task remembers.
REMEMBERED = 1 << 20
K1, B = 1.2, 0.75
#: Strongest tokens by which documents are sorted; the later ones part the documents of a frequent one.
STRONGEST = 4
#: Tokens of the documents whose strongest tokens are found at once.
TOGETHER = 1 << 15
#: Going through a whole shard in order takes as long as looking up one in so many of its entries.
SWEEP = 4
#: Columns of the tokenised documents.
STORED = ["doc_id", "packed", "n_tokens", "copy", "block", "held"]
MARK = "\x1f"
#: Words tokenised in one call; the tokenizer is slower on longer and on shorter texts.
CALL = 100


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of all runs, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


#: 2 for an ASCII letter, 1 for a visible ASCII character of another kind.  A word is cut between a 2 and a 1, where the
#: tokenizer cuts as well, so that "end", "end." and "end)" hold one word.
KINDS = bytes(2 if chr(c).isalpha() else 1 for c in range(33, 127)).join((bytes(33), bytes(129)))
LOWER_CASE = LOWER.tobytes()
#: How special tokens begin.
SPECIAL = "<|"


class WordTokenizer:
    """Token ids of many texts, each distinct word being tokenised once.

    Only for tokenizers that ignore case, whose tokens never span white space
    or hold an ASCII letter before another visible ASCII character, and do not
    depend on the words around.  Special tokens begin with SPECIAL.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.no_normalizer = self.tokenizer.normalizer, normalizers.Sequence([])
        self.mark = self._encode(MARK)[0]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encode_marked(self, words: list[str]) -> np.ndarray:
        """The ids of the words, and the id of MARK after each.

        Texts are normalised beforehand: within a call the tokenizer also tracks where each character came from.
        """
        texts = [f" {MARK} ".join([*words[k : k + CALL], ""]) for k in range(0, len(words), CALL)]
        if self.normalizer is not None:
            texts = [self.normalizer.normalize_str(t) for t in texts]
            self.tokenizer.normalizer = self.no_normalizer
        try:
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        finally:
            self.tokenizer.normalizer = self.normalizer
        return np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([MARK not in w and SPECIAL not in w for w in words])
        ids = self._encode_marked([w for w, p in zip(words, plain) if p])
        marks = np.flatnonzero(ids == self.mark)
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(marks, prepend=-1) - 1
        starts = np.zeros(len(words), np.int64)
        starts[plain] = marks - sizes[plain]
        pools = [self.pool, ids]
        end = len(self.pool) + len(ids)
        starts += len(self.pool)
        for k in np.flatnonzero(~plain):
            pools.append(self._encode(words[k]))
            starts[k], sizes[k] = end, len(pools[-1])
            end += sizes[k]
        self.pool = np.concatenate(pools)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.starts, self.sizes = (
            np.insert(known, at, new[order]) for known, new in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        raw, rows = text_bytes(texts)
        data = raw.tobytes()
        special = SPECIAL.encode() in data  # special tokens are told by their case, and stay whole
        if not special:
            data = data.translate(LOWER_CASE)
            raw = np.frombuffer(data, np.uint8)
        first, last, _ = find_words(raw, rows)
        if not special:
            kinds = np.frombuffer(data.translate(KINDS), np.uint8)
            inside = kinds[:-1] > kinds[1:]
            inside &= kinds[1:] > 0
            inside[rows[(rows > 0) & (rows < len(raw))] - 1] = False
            cuts = np.flatnonzero(inside) + 1
            first, last = np.sort(np.concatenate([first, cuts])), np.sort(np.concatenate([last, cuts]))
        before = np.searchsorted(first, rows)
        if not len(first):
            return [np.empty(0, np.uint32)] * len(texts)
        codes, words = pd.factorize(hash_words(raw, first, last))
        where = np.searchsorted(self.hashes, words)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[where] != words) if len(self.hashes) else np.arange(len(words))
        if len(new):
            seen = np.full(len(words), -1)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            if len(self.hashes) > REMEMBERED:
                self._forget()
                new = np.arange(len(words))
            self._learn(words[new], [data[first[k] : last[k]].decode() for k in seen[new]])
            where = np.searchsorted(self.hashes, words)
        sizes = self.sizes[where][codes]
        ids = self.pool[ragged(self.starts[where][codes], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[before]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer with the words it knows; tasks that share a Python process share it."""
    return WordTokenizer(definition)


class Corpus:
    """What BM25 knows of the whole corpus: the weight of each token id, and the mean length of a document."""

    def __init__(self, holders: np.ndarray, n_docs: int, n_tokens: int):
        self.holders, self.mean = holders, n_tokens / max(n_docs, 1)
        self.idf = np.log1p((n_docs - holders + 0.5) / (holders + 0.5))

    def strongest(self, texts: list[np.ndarray]) -> np.ndarray:
        """Per document, the tokens with the most weight among those that other documents hold too; -1 fills up."""
        each, n_tokens = np.arange(len(texts)), len(self.holders)
        owner = np.repeat(each * n_tokens, [len(t) for t in texts])
        pairs, counts = np.unique(owner + np.concatenate(texts), return_counts=True)
        owner, terms = np.divmod(pairs, n_tokens)
        starts = np.searchsorted(owner, each)
        weights = np.where(self.holders[terms] > 1, counts * self.idf[terms], -1.0)
        top = np.empty((len(texts), STRONGEST), np.int64)
        for k in range(STRONGEST):
            most = np.maximum.reduceat(weights, starts)
            at = np.flatnonzero(weights == most[owner])
            at = at[np.searchsorted(owner[at], each)]  # of equal weights, the smallest token
            top[:, k] = np.where(most > 0, terms[at], -1)
            weights[at] = -1.0
        return top


class Shard:
    """BM25 over the token ids of some documents: which of them are most like one of them."""

    def __init__(self, texts: list[np.ndarray], corpus: Corpus):
        sizes = np.array([len(t) for t in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        terms, self.docs = np.divmod(pairs, len(texts))
        known, code, df = np.unique(terms, return_inverse=True, return_counts=True)
        norm = K1 * (1 - B + B * sizes / corpus.mean)
        self.weights = (corpus.idf[terms] * counts * (K1 + 1) / (counts + norm[self.docs])).astype(np.float32)
        self.starts, self.sizes = np.cumsum(df) - df, df
        order = np.argsort(self.docs, kind="stable")
        self.terms, self.by_doc = code[order], self.weights[order].astype(np.float64)
        self.bounds = np.searchsorted(self.docs[order], np.arange(len(texts) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for the distinct terms of one."""
        terms = self.terms[self.bounds[doc] : self.bounds[doc + 1]]
        if SWEEP * self.sizes[terms].sum() < len(self.docs):
            at = ragged(self.starts[terms], self.sizes[terms])
            return np.bincount(self.docs[at], self.weights[at], len(self.bounds) - 1)
        asked = np.zeros(len(self.sizes))
        asked[terms] = 1
        return np.add.reduceat(asked[self.terms] * self.by_doc, self.bounds[:-1])


def pack_shard(texts: list[np.ndarray], corpus: Corpus, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (text, start, length) that hold every id of the texts once.

    All sequences are full, but for those of the last few tokens, whose lengths
    are powers of two and so need no padding either.
    """
    sequences, start, left = [], np.zeros(len(texts), np.int64), np.array([len(t) for t in texts], np.int64)
    for k in np.flatnonzero(left >= window):
        whole = left[k] // window
        sequences += [[(k, p * window, window)] for p in range(whole)]
        start[k], left[k] = whole * window, left[k] % window
    open_texts = np.flatnonzero(left)
    if not len(open_texts):
        return sequences
    index = Shard([texts[k][start[k] :] for k in open_texts], corpus)
    total, seed, turn = int(left.sum()), -1, 0
    while total:
        while seed < 0 or not left[open_texts[seed]]:
            seed, turn = turn, turn + 1
        room = window if total >= window else 1 << (total.bit_length() - 1)
        total -= room
        sequence, scores = [], None
        at = seed
        while room:
            k = open_texts[at]
            take = min(room, int(left[k]))
            sequence.append((k, int(start[k]), take))
            start[k] += take
            left[k] -= take
            room -= take
            if room:
                if scores is None:
                    scores = np.where(left[open_texts] > 0, index.scores(seed), -1.0)
                scores[at] = -1.0
                at = int(scores.argmax())
        seed = at if left[open_texts[at]] else -1
        sequences.append(sequence)
    return sequences


def _number(n_tokens: int) -> np.dtype:
    """The smallest number that holds every token id."""
    return np.dtype("<u2" if n_tokens <= 1 << 16 else "<u4")


def _tokenised(definition: str, n_tokens: int) -> callable:
    """The ids of each text with END_ID, compressed; then a row with how many texts of the partition hold each token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, kind = word_tokenizer(definition), _number(n_tokens)
        held, last = np.zeros(n_tokens, np.int64), np.zeros(n_tokens, np.int64)
        for batch in slices(batches):
            sizes, packed = [], []
            for ids in tokenizer.encode(batch.column("text")):
                ids = np.append(ids, np.uint32(END_ID))
                places = np.arange(len(ids))
                last[ids] = places
                held[ids[last[ids] == places]] += 1  # each token at one of its places
                sizes.append(len(ids))
                packed.append(pa.compress(ids.astype(kind).tobytes(), "zstd", asbytes=True))
            columns = [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64()), batch.column("copy"), batch.column("block")]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sizes), pa.list_(pa.int64()))], STORED)
        if held.any():
            nothing = [pa.nulls(1, t) for t in (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([held], pa.list_(pa.int64()))], STORED)

    return run


def _ids(batch: pa.RecordBatch, corpus: Corpus) -> Iterator[np.ndarray]:
    kind = _number(len(corpus.holders))
    for packed, n in zip(batch.column("packed"), batch.column("n_tokens").to_pylist()):
        yield np.frombuffer(pa.decompress(packed.as_buffer(), kind.itemsize * n, "zstd", asbytes=True), kind)


def corpus_of(tokenised: DataFrame, n_tokens: int) -> Corpus:
    """Counts over all documents; only one number for each entry of the tokenizer's vocabulary comes to the driver."""
    sums = tokenised.agg(F.count("packed"), F.sum("n_tokens")).first()
    held = tokenised.where("held is not null").select(F.posexplode("held").alias("token", "docs")).where("docs > 0")
    held = held.groupBy("token").agg(F.sum("docs").alias("docs")).toPandas()
    holders = np.zeros(n_tokens, np.int64)
    holders[held["token"].to_numpy(np.int64)] = held["docs"].to_numpy(np.int64)
    return Corpus(holders, sums[0], sums[1] or 0)


def _with_strongest(corpus: Corpus) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()  # all documents are tokenised by now, and later steps need the space
        for batch in batches:
            part = np.cumsum(batch.column("n_tokens").to_numpy()) // TOGETHER
            parts = groupby(zip(part, _ids(batch, corpus)), itemgetter(0))
            top = np.concatenate([np.empty((0, STRONGEST), np.int64), *(corpus.strongest([ids for _, ids in p]) for _, p in parts)])
            for k in range(STRONGEST):
                batch = batch.append_column(f"top{k}", pa.array(top[:, k]))
            yield batch

    return run


def _packed(corpus: Corpus, with_ids: bool) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        following = (context.partitionId() if context else 0) << 33
        names, texts, blocks, tokens, copy = [], [], [], 0, None

        def rows() -> pa.RecordBatch:
            nonlocal following
            sequences = pack_shard(texts, corpus)
            flat = [(names[k], s, n, len(texts[k]), following + i) for i, q in enumerate(sequences) for k, s, n in q]
            offsets = [sum(p[2] for p in q[:j]) for q in sequences for j in range(len(q))]
            pieces = [texts[k][s : s + n] for q in sequences for k, s, n in q]
            following += len(sequences)
            doc, start, size, whole, sequence = zip(*flat)
            crc = [zlib.crc32(np.ascontiguousarray(p, "<u4")) for p in pieces]
            columns = {"doc_id": doc, "start": start, "length": size, "ids_crc32": crc, "doc_tokens": whole, "sequence_id": sequence, "offset": offsets}
            columns["block"] = [blocks[q[0][0]] for q in sequences for _ in q]
            out = {c: pa.array(v, pa.int64()) for c, v in columns.items()}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).astype(np.int32)))
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for name, ids, of, block in zip(batch.column("doc_id").to_pylist(), _ids(batch, corpus), batch.column("copy").to_pylist(), batch.column("block").to_pylist()):
                if names and (tokens >= SHARD_TOKENS or of != copy):
                    yield rows()
                    names, texts, blocks, tokens = [], [], [], 0
                copy = of
                names.append(name)
                texts.append(ids)
                blocks.append(block)
                tokens += len(ids)
        if names:
            yield rows()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True, mixed: bool = False) -> DataFrame:
    """Pieces (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]) of all documents.

    tokenizer is the path of a tokenizer definition whose tokens lie within
    words; the file is sent to the tasks.  Every row of docs (doc_id, text) is
    one document, ended by END_ID; a null text holds that id alone.  Sequences
    have WINDOW tokens, or fewer by a power of two at the end of a shard.
    Documents are shuffled by range of their strongest tokens, so how they are
    stored does not matter.  With mixed, docs has the copy and block of each
    row: copies of one document then never share a sequence, and a column
    block holds that of a sequence's first document.  Else such columns, like
    all others, are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    numbers = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "block")
    kinds = ", ".join(f"{c} long" for c in numbers) + (", ids array<int>" if with_ids else "")
    given = [(F.col(c) if mixed else F.lit(0)).cast("long").alias(c) for c in ("copy", "block")]
    stored = "doc_id long, packed binary, n_tokens long, copy long, block long"
    n_tokens = Tokenizer.from_str(definition).get_vocab_size()
    tokenised = cut_lineage(docs.select("doc_id", "text", *given).mapInArrow(_tokenised(definition, n_tokens), stored + ", held array<long>"))
    corpus = corpus_of(tokenised, n_tokens)
    tokenised = tokenised.where("packed is not null").drop("held")
    tops = [f"top{k}" for k in range(STRONGEST)]
    ranked = tokenised.mapInArrow(_with_strongest(corpus), stored + ", " + ", ".join(f"{t} long" for t in tops))
    order = ["copy", *tops, F.xxhash64("doc_id")]
    packed = ranked.repartitionByRange(*order).sortWithinPartitions(*order).drop(*tops).mapInArrow(_packed(corpus, with_ids), kinds)
    return packed if mixed else packed.drop("block")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, without the ids themselves."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path, with_ids=False)
