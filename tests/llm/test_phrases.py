"""Phrase counts and collocations against a count in plain Python, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from graphfold.llm import phrases
from graphfold.llm.phrases import MisraGries, collocations


def plain(rows, least, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *p), a in found.items():
        cuts = [(2_000_000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        longer = [b for (other, *q), b in found.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= 80 * a for b in longer):
            rows.append((lang, -score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]], words[lang]))
    out = []
    for lang in words:
        mine = sorted(r for r in rows if r[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (_, score, a, p, l, r, n) in enumerate(mine)]
    return sorted(out)


def made_up_rows(count=400):
    random = Random(5)
    words = ["the", "of", "The", "new", "York", "é", "x-1", "end", "<b>", "city"] + [f"w{i}" for i in range(60)]
    weights = [30, 20, 10, 9, 9, 5, 5, 5, 5, 5] + [1] * 60
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "; ", "\x0b"]
    rows = [(None, "en"), ("", "en"), (" .,\n", None), ("new york city hall", ""), ("a", None)]
    for i in range(count):
        text = "".join(w + random.choice(gaps) for w in random.choices(words, weights, k=random.randint(1, 60)))
        rows.append((text, random.choice(["en", "en", "fr", None])))
    return rows + [rows[9]] * 7


def check(spark, rows, least, top):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n long").repartition(4)
    assert sorted(tuple(r) for r in collocations(docs, least, top).collect()) == plain(rows, least, top)


def test_collocations(spark):
    check(spark, made_up_rows(), 5, 40)


def test_text_of_several_stretches(spark):
    text = ". ".join(t for t, _ in made_up_rows(900) if t)
    check(spark, [(text * (1 + 2 * phrases.PIECE // len(text)), "en"), ("the city " * 300_000, "fr")], 2000, 50)


def test_tasks_do_not_repeat_phrases():
    """A frequent phrase is passed on by few of the tasks that read it."""
    words = " ".join(f"w{i}" for i in range(200))
    tasks = [pa.RecordBatch.from_pydict({"lang": ["en"], "text": [words], "tag": pa.array([i], pa.int32())}) for i in range(256)]
    parts = pa.concat_batches([b for task in tasks for b in phrases.summarise(8)(iter([task]))])
    found = pa.concat_batches(list(phrases.survivors(30, 8, 12)(iter([parts.sort_by("bucket")]))))
    bits = bytearray(1 << 20 >> 3)
    for bucket, part in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        bits[bucket << 9 : bucket + 1 << 9] = part
    named = [b for task in tasks for b in phrases.name_survivors(SimpleNamespace(value=bytes(bits)), 8, 20)(iter([task]))]
    texts = [p for b in named for p in b["phrase"].to_pylist() if p]
    assert len(set(texts)) == 200 + 199 + 198 + 197 and len(texts) < 2 * len(set(texts))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_frequent_keys_survive():
    random = np.random.default_rng(1)
    keys = np.concatenate([random.zipf(1.3, 200_000) % 50_000, np.repeat(np.arange(60_000, 60_100), 40)]).astype(np.uint32)
    random.shuffle(keys)
    summary = MisraGries(2 * len(keys) // 40 + 1)
    for part in np.array_split(keys, 300):
        summary.add(part, np.ones(len(part), np.int64))
        summary.merge()
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= 40]) <= set(summary.frequent(40)) and len(summary.keys) <= summary.capacity < len(values)
