"""Token alignment against a plain restatement that looks at every byte, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from graphfold.llm.alignment import END, Tokenizers, chunk_fragment, chunks, combine, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def file(name):
    with open(os.path.join(FOLDER, name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def files():
    return file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model")


def made_up_texts():
    random = Random(8)
    words = ["the", "counterrevolution", "naïve", "ÉTÉ", "don't", "1234567", "数据", "😀😀", "<|endoftext|>", "</s>", "a b", "...", "x_y=z;", "​", "thththbleon"]
    gaps = [" ", " ", " ", "  ", "\n", "\t ", " \n\n ", "", "   "]
    texts = [None, "", " ", "\n", "a", " a ", "▁", "a ▁b", "ﬁne", "é", "x" * 3000, "　 x", "nul\0nul", "é" * 700 + " b"]
    for _ in range(60):
        texts.append("".join(random.choice(words) + random.choice(gaps) for _ in range(random.randint(1, 80))))
    return texts + [texts[-1]] * 3


def plain(texts):
    a_files, b_files = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_files.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in letters]
    byte = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(others)}
    each = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in a_files.id_to_token(i))) for i in a_files.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in b_files.encode(text or ""):
            piece = b_files.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_files.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            each.append(None)
            continue
        owner = [[k for k, (_, x) in enumerate(t) for _ in x] for t in (a, b)]  # the token of each byte
        links = sorted(set(zip(*owner)))
        groups, begin = [], 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or all(o[at] != o[at - 1] for o in owner):
                groups.append("|".join(",".join(str(t[k][0]) for k in sorted(set(o[begin:at]))) for t, o in ((a, owner[0]), (b, owner[1]))))
                begin = at
        each.append((len(a), len(b), groups, [(a[i][0], b[j][0]) for i, j in links]))
    counts = Counter(p for e in each if e for p in set(e[3]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (n, 0, 0, 0, 0, "", 0, 0) if e is None else
        (n, e[0], e[1], len(e[2]), len(e[3]), hashlib.sha256(";".join(e[2]).encode()).hexdigest(), sum(counts[p] == best[p[0]] for p in e[3]), sum(counts[p] for p in e[3]))
        for n, e in enumerate(each)]


@pytest.mark.parametrize("size, most_pairs", [(1 << 18, 1 << 20), (50, 0), (7, 1 << 20)])
def test_token_alignment(spark, files, size, most_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = sorted(tuple(r) for r in token_alignment(docs, *files, size, most_pairs).collect())
    assert got == plain(texts)


def test_repeated_rows_and_no_rows(spark, files):
    rows = [(1, "the same text " * 20)] * 3 + [(1, "another text " * 20), (None, "a text without an id " * 9), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = token_alignment(docs, *files, 100).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    assert len({tuple(r) for r in got}) == 4
    assert token_alignment(docs.where("false"), *files).count() == 0


def test_fragments_in_any_order(files):
    both, random = Tokenizers(*files), Random(2)
    text = next(t for t in reversed(made_up_texts()) if len(t) > 300)
    whole = (" " + text).encode()
    for size in (3, 11, 100):
        assert b"".join((" " + c).encode()[a:b] for c, a, b in chunks(text, size)) == whole
    (a,), (b,), (spelt,) = both.encode([text])
    parts = [chunk_fragment(both, a, b, spelt, at, at + 2) for at in range(0, len(whole), 2)]  # most of them within a word
    assert any(not p.cut for p in parts) and any(len(p.head[0]) + len(p.head[1]) for p in parts if p.cut)
    results = []
    for _ in range(5):
        left = list(parts)
        while len(left) > 1:
            k = random.randrange(len(left) - 1)
            left[k : k + 2] = [combine(both, left[k : k + 2])]
        done = combine(both, [left[0], END])
        results.append((done.closed, done.n_links, done.pairs.tobytes(), done.times.tobytes()))
        assert not any(len(x) for x in (*done.head, *done.tail))
    assert len(set(results)) == 1 and np.frombuffer(results[0][3], np.int64).sum() == results[0][1]
