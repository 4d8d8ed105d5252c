"""Pseudo-likelihood of documents under a small network that sees both sides of each word.

The network predicts a word from the two words before and the two after it.
It is trained in numpy by all partitions of the corpus at once; their weights
are averaged by Spark, and the average scores every document.  Words are
hashed to codes of three digits, predicted digit by digit, so the network has
one size for any corpus.  Words that share a code are told apart by how often
each occurs in the corpus; these counts are a table that grows with the corpus
and is joined to the words of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.functions.batches import slices
from graphfold.llm.words import LOWER, find_words, hash_words, text_bytes
from graphfold.session import cut_lineage

BASE, DIGITS, WIDTH, SIDES = 16, 3, 16, (-2, -1, 1, 2)
CODES = BASE**DIGITS
#: Where the weights begin that belong to the digits before each digit.
GIVEN = [sum(BASE**k for k in range(digit)) for digit in range(DIGITS + 1)]
#: Rows of WIDTH weights that each part of the network takes.  Code 0 stands for the world outside the text.
PARTS = {"context": len(SIDES) * CODES, "given": GIVEN[-1], "out": DIGITS * BASE, "bias": DIGITS * BASE // WIDTH}
BATCH, RATE = 1 << 12, 0.01
#: Most frequent words, whose counts are sent to the tasks; all others are joined.
FREQUENT = 1 << 16


class Model(NamedTuple):
    """The network's weights, how often each word occurs (word, code, n), and from it the words of each code and the frequent words."""

    weights: np.ndarray
    words: DataFrame
    totals: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray


def new_weights() -> np.ndarray:
    """The weights from which every partition starts."""
    return np.random.default_rng(1).normal(0, 0.1, (sum(PARTS.values()), WIDTH)).astype(np.float32)


def _split(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parts of one weight matrix."""
    ends = np.cumsum(list(PARTS.values()))
    views = dict(zip(PARTS, np.split(weights, ends[:-1])))
    return views | {"out": views["out"].reshape(DIGITS, BASE, WIDTH), "bias": views["bias"].reshape(DIGITS, BASE)}


def _code(words: np.ndarray) -> np.ndarray:
    """The code of each word's hash; 0 is not among them."""
    return (words.view(np.uint64) % np.uint64(CODES - 1)).astype(np.int64) + 1


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of each word of all texts, the words before each text, and the words' hashes; A-Z count as a-z."""
    raw, rows = text_bytes(texts)
    raw = LOWER[raw]
    first, last, before = find_words(raw, rows)
    words = hash_words(raw, first, last) if len(first) else np.empty(0, np.uint64)
    return _code(words), before, words.view(np.int64)


def contexts(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each side and word the row of its neighbour's weights; neighbours stay within the text."""
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    out = np.zeros((len(SIDES), len(codes)), np.int64)
    for k, side in enumerate(SIDES):
        here, there = (slice(None, -side), slice(side, None)) if side > 0 else (slice(-side, None), slice(None, side))
        out[k, here] = np.where(text[here] == text[there], codes[there], 0)
        out[k] += k * CODES
    return out


def _softmax(scores: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of all choices, what makes them probabilities, and the log-probability of the one at hand."""
    np.clip(scores, -60, 60, out=scores)  # far beyond what training reaches, and safe to exponentiate
    chosen = scores[np.arange(len(at)), at]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    return scores, 1 / total, chosen - np.log(total)


def predict(weights: np.ndarray, near: np.ndarray, codes: np.ndarray, gradient: np.ndarray | None = None) -> np.ndarray:
    """The log-probability of each word given its neighbours; adds to the gradient of the mean loss if given."""
    w, g = _split(weights), None if gradient is None else _split(gradient)
    inner, back, logs, rows = sum(w["context"].take(k, 0) for k in near), 0, 0, np.arange(len(codes))
    for digit in range(DIGITS):
        known, at = np.divmod(codes // BASE ** (DIGITS - 1 - digit), BASE)
        known += GIVEN[digit]
        hidden = np.tanh(inner + w["given"].take(known, 0))
        p, share, log = _softmax(hidden @ w["out"][digit].T + w["bias"][digit], at)
        logs = logs + log
        if g:
            p *= (share / len(codes))[:, None]
            p[rows, at] -= 1 / len(codes)
            g["out"][digit] += p.T @ hidden
            g["bias"][digit] += p.sum(0)
            own = (p @ w["out"][digit]) * (1 - hidden**2)
            _add_rows(g["given"], known, own)
            back = back + own
    if g:
        back = back.astype(np.float64)
        for k in near:
            _add_rows(g["context"], k, back)
    return logs


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of the rows to the table's row that `at` names; many may name the same."""
    low = at.min()
    cells = ((at - low) * WIDTH)[:, None] + np.arange(WIDTH)
    sums = np.bincount(cells.ravel(), rows.ravel()).reshape(-1, WIDTH)
    table[low : low + len(sums)] += sums


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all texts of a partition, by Adam, and emit the weights times the number of words."""
    weights = new_weights()
    mean, square, gradient, step = (np.zeros_like(weights) for _ in range(4))
    steps = seen = 0
    for batch in slices(batches):
        codes, before, _ = word_codes(batch.column("text"))
        near = contexts(codes, before)
        for at in range(0, len(codes), BATCH):
            gradient[:] = 0
            part = codes[at : at + BATCH]
            predict(weights, near[:, at : at + BATCH], part, gradient)
            steps, seen = steps + 1, seen + len(part)
            mean *= 0.9
            mean += np.multiply(gradient, 0.1, out=step)
            square *= 0.99
            square += np.multiply(np.square(gradient, out=gradient), 0.01, out=step)
            np.sqrt(np.multiply(square, 1 / (1 - 0.99**steps), out=step), out=step)
            step += 1e-6
            weights -= np.multiply(np.divide(mean, step, out=step), RATE / (1 - 0.9**steps), out=step)
    if seen:
        columns = [pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(np.full(len(weights), float(seen)))]
        columns += [pa.array(weights[:, j].astype(np.float64) * seen) for j in range(WIDTH)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "words", *(f"w{j}" for j in range(WIDTH))])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, counts = np.unique(word_codes(batch.column("text"))[2], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(_code(words)), pa.array(counts)], ["word", "code", "n"])


def train(docs: DataFrame, frequent: int = FREQUENT) -> Model:
    """The network, trained on every text of docs (text), and the counts of all their words.

    Each partition makes one pass from the same start; the result is the mean
    of their weights by number of words.  That mean, the sums of the codes and
    the counts of the most frequent words come to the driver, all of a fixed
    size; the counts of all words stay a table.
    """
    columns = [f"w{j}" for j in range(WIDTH)]
    parts = docs.select("text").mapInArrow(_trained, "row int, words double, " + ", ".join(f"{c} double" for c in columns))
    mean = parts.groupBy("row").agg(*[(F.sum(c) / F.sum("words")).alias(c) for c in columns]).toPandas().sort_values("row")
    weights = mean[columns].to_numpy(np.float32) if len(mean) else new_weights()
    words = cut_lineage(docs.select("text").mapInArrow(_counted, "word long, code long, n long").groupBy("word", "code").agg(F.sum("n").alias("n")))
    sums = words.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(CODES)
    totals[sums["code"].to_numpy(np.int64)] = sums["n"]
    most = words.orderBy(F.desc("n"), "word").limit(frequent).toPandas().sort_values("word")
    return Model(weights, words, totals, most["word"].to_numpy(np.int64), most["n"].to_numpy(np.float64))


def _scored(weights: np.ndarray, totals: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> callable:
    """Scores that lack only the logarithms of the counts of rare words, which are listed."""
    of_code, of_word = np.log(totals + 1), np.log(np.append(counts, 1))
    frequent = np.append(frequent, np.iinfo(np.int64).max)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        following = (context.partitionId() if context else 0) << 33
        for batch in slices(batches):
            codes, before, words = word_codes(batch.column("text"))
            near, logs = contexts(codes, before), np.zeros(len(codes) + 1)
            for at in range(0, len(codes), BATCH):
                logs[at + 1 : at + 1 + BATCH] = predict(weights, near[:, at : at + BATCH], codes[at : at + BATCH])
            place = np.searchsorted(frequent, words)
            known = (frequent[place] == words) & (place < len(frequent) - 1)
            logs[1:] += np.where(known, of_word[place], 0) - of_code[codes]
            sums = np.diff(np.cumsum(logs)[before])
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[before].astype(np.int32)), pa.array(words[~known]))
            rows = pa.array(np.arange(following, following + len(sums)))
            following += len(sums)
            yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id"), pa.array(np.diff(before).astype(np.int64)), pa.array(sums), rare], ["row", "doc_id", "n_words", "sum", "rare"])

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Rows (doc_id, n_words, log_likelihood, mean_log_likelihood), one per row of docs (doc_id, text).

    log_likelihood sums the log-probability of every word given those around
    it: that of its code, and that of the word among those of its code, where
    one occurrence is set aside for words the corpus does not have.  A text
    without words, or null, has a sum of 0 and no mean.
    """
    run = _scored(model.weights, model.totals, model.frequent, model.counts)
    scored = cut_lineage(docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, n_words long, sum double, rare array<long>"))
    rare = scored.select(F.col("row").alias("_row"), F.explode("rare").alias("word")).join(model.words, "word")
    logs = rare.groupBy("_row").agg(F.sum(F.ln("n")).alias("logs"))
    whole = scored.join(logs, F.col("row") == F.col("_row"), "left").select("doc_id", "n_words", (F.col("sum") + F.coalesce("logs", F.lit(0.0))).alias("log_likelihood"))
    return whole.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, train(docs))
