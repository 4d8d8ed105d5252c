"""Operators on texts against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import re
import tarfile
import zlib
from collections import Counter
from random import Random
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import sequence_packing
from graphfold.llm import packing
from graphfold.llm.chat import escape, format_conversations, read_conversations, unescape
from graphfold.llm.likelihood import score, train, word_codes
from graphfold.llm.mixing import mix_sources, mixing_plan
from graphfold.llm.near_duplicates import near_duplicates
from graphfold.llm.packing import END_ID, STRONGEST, Corpus, WordTokenizer, pack_documents
from graphfold.llm.quality import clean_documents
from graphfold.llm.secrets import find_secrets, mask_secrets, scan_documents
from graphfold.llm.sentences import REACH, remove_repeats
from graphfold.session import cut_lineage

WORDS = [f"word{i}" for i in range(400)]
TEXTS = [
    None, "", "   \n\t ", "one", "one two", "Same same SAME same same same", " ".join(WORDS[:60]) + ".",
    " ".join(WORDS[:60]) + ".", " ".join(WORDS[:59]) + " other.", " ".join(WORDS[100:300]), "a\x0bb\x0cc d é.ü",
    "\n".join([" ".join(WORDS[:30])] * 3), "x " * 5000, "Home | News | Shop | About | Help\n" + " ".join(WORDS[300:380]),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i else None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, empty):
    for row in clean_documents(docs).collect():
        w = words(row["text"])
        lines = [x for x in (row["text"] or "").split("\n") if words(x)]
        runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in range(3)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
    menu = clean_documents(docs).where("doc_id = 13").first()
    assert menu["kept"] and "Home" not in menu["clean_text"] and menu["clean_text"].startswith("word300")
    assert clean_documents(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    def shingles(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = {i: shingles(text) for i, text in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r["doc_id"]: r for r in near_duplicates(docs, 0.85).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_in_one_large_group(spark):
    """Variants of one text, some of them too far apart to be linked with each other."""
    random, texts = Random(5), []
    for i in range(120):
        text = WORDS[:150]
        for at in random.sample(range(150), i % 12):
            text[at] = f"own{i}at{at}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        new = [min(low[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 85 * len(a | b)) for a in sets]
        if new == low:
            break
        low = new
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(low)) and len(set(low)) > 20


def test_secrets_behind_layers(spark, docs):
    secret = 'password = "not-a-real-one"'  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (quote(secret), quote(quote(secret)), "".join(f"\\u{ord(c):04x}" for c in secret), packed, base64.b64encode(quote(packed).encode()).decode()):
        text = f"é start {hidden} end"
        assert find_secrets(text) == ([], [(8, 8 + len(hidden), "assign")])
        row = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert mask_secrets(row).first()["text"] == "é start <assign> end"
    assert find_secrets(secret)[0] == [(0, len(secret) - 1, "assign")]
    assert find_secrets("z" * 300_000 + " " + quote(secret) + r" \u0061")[1] == [(300_001, 300_001 + len(quote(secret)), "assign")]
    none = hashlib.sha256(b"").hexdigest()
    assert {r["base_sha256"] for r in scan_documents(docs).collect()} == {none}


def test_secrets_in_archives_and_wrapped_base64():
    secret = b'password = "not-a-real-one"'  # made up for the test
    noise = Random(4).randbytes(300)
    file = io.BytesIO()
    with tarfile.open(fileobj=file, mode="w:gz") as archive:
        for name, data in (("noise", noise), ("settings", secret)):
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    for data in (file.getvalue(), b"\0" + secret, b"some words before it, so that a line ends in " + secret):
        plain, wrapped = base64.b64encode(data).decode(), base64.encodebytes(data).decode().strip()
        assert (4, 4 + len(plain), "assign") in find_secrets(f"see {plain} end")[1]
        assert (4, 4 + len(wrapped), "assign") in find_secrets(f"see\n{wrapped}\nThe end.")[1]


def test_secrets_in_paths_members_and_other_codes():
    secret = b'password = "not-a-real-one"'  # made up for the test
    code = lambda data: base64.b64encode(data).decode()
    long = code(b"x" * 22_000 + secret)  # lies across the end of the first part unfolded
    for hidden in (
        *("https://x.example/" + "a" * n + "/" + code(data) for n in range(4) for data in (secret, gzip.compress(secret), zlib.compress(secret))),
        code(gzip.compress(b"first") + gzip.compress(secret)), code(gzip.compress(b"a " * ((1 << 21) - 5000) + long.encode() + b" end")),
        code(secret.decode().encode("utf-16")), code(secret.decode().encode("utf-16-be")), "a=%31&text=password+%3D+not-a-real-one",
    ):
        found = find_secrets(f"see {hidden} end")[1]
        assert any(kind == "assign" and 4 <= start < end <= 4 + len(hidden) for start, end, kind in found), hidden[:80]


def test_a_compressed_bomb_stays_small():
    import tracemalloc

    bomb = base64.b64encode(gzip.compress(gzip.compress(b"0 " * (1 << 27)))).decode()
    tracemalloc.start()
    assert find_secrets(f"see {bomb} end") == ([], [])
    assert tracemalloc.get_traced_memory()[1] < 1 << 27
    tracemalloc.stop()


def test_clean_documents_can_be_filtered(spark, docs):
    plan = clean_documents(docs).where("kept and n_words > 10").select("doc_id")
    assert {r[0] for r in plan.collect()} == {r["doc_id"] for r in clean_documents(docs).collect() if r["kept"] and r["n_words"] > 10}


def test_repeats_leave_the_first(spark, empty):
    passage = " ".join(WORDS[:20]) + ". " + " ".join(WORDS[20:40]) + ". " + " ".join(WORDS[40:60]) + "."
    rows = [(2, f"Before this. {passage} After."), (1, passage), (3, None), (4, "Short one. Short two."), (5, "Short one. Short two.")]
    out = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1]["text"] == passage and out[2]["text"] == "Before this. After." and out[2]["n_removed"] == 3
    assert out[3]["text"] is None and out[5]["text"] == "Short one. Short two."
    assert remove_repeats(empty).count() == 0


def test_repeats_within_a_sentence(spark):
    random = Random(8)
    rows, expected = [], {}
    for i in range(40):
        passage = " ".join(random.choices(WORDS, k=25 + i))
        rows += [(i, f"a{i} b{i} {passage} c{i} d{i}."), (100 + i, f"Say e{i} {passage} f{i} so.")]
        expected |= {i: rows[-2][1], 100 + i: f"Say e{i} f{i} so."}
    short = " ".join(WORDS[:24])
    rows += [(200, f"One {short} two."), (201, f"Three {short} four.")]
    expected |= dict(rows[-2:])
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_repeats_against_all_windows(spark):
    """Of 50 words that stand earlier all go but for REACH at the edges, and none go outside of 13 that do."""
    random = Random(5)
    long_texts = [random.choices(WORDS, k=300) for _ in range(3)]
    texts = {}
    for i in range(60):
        words = []
        for j in range(3):
            words += [f"own{i}_{j}_{k}" for k in range(random.randint(0, 30))]
            begin = random.randrange(280)
            words += random.choice(long_texts)[begin : begin + random.randint(10, 120)]
        texts[i] = words

    def covered(size: int, edge: int) -> dict[int, set[int]]:
        seen, out = set(), {}
        for i, words in texts.items():
            out[i] = set()
            for k in range(len(words) - size + 1):
                window = tuple(words[k : k + size])
                if window in seen:
                    out[i] |= set(range(k + edge, k + size - edge))
                seen.add(window)
        return out

    surely, at_most = covered(50, REACH), covered(13, 0)
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words, left = texts[r["doc_id"]], r["text"].split()
        assert not Counter(left) - Counter(w for k, w in enumerate(words) if k not in surely[r["doc_id"]])
        assert not Counter(w for k, w in enumerate(words) if k not in at_most[r["doc_id"]]) - Counter(left)


def test_packing_holds_every_token_once(docs, empty):

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces, sizes = {}, Counter()
    for r in sorted(pack_documents(docs, path).collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert len(pieces.setdefault(r["doc_id"], [])) == r["start"]
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"])) == r["ids_crc32"]
        pieces[r["doc_id"]] += r["ids"]
        sizes[r["sequence_id"]] += r["length"]
    assert pieces == {i: plain.encode(t or "", add_special_tokens=False).ids + [END_ID] for i, t in enumerate(TEXTS)}
    assert all(n & (n - 1) == 0 for n in sizes.values())
    assert pack_documents(empty, path).count() == 0


def test_packing_learns_a_word_once_whatever_follows_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, tokenizer = Tokenizer.from_str(definition), WordTokenizer(definition)
    texts = ["end End. end) (end end$$$ it's IT'S don't l'été a1b2", "Áb= a≠b ǅx ΣΣ. x\x1fy end_end end|end", "end<|endoftext|>end <|EndOfText|> a<|b", None, ""]
    for text in texts:
        ids = tokenizer.encode(pa.array([text, "end", text], pa.string()))
        assert [i.tolist() for i in ids] == [plain.encode(t or "", add_special_tokens=False).ids for t in (text, "end", text)]
    known = WordTokenizer(definition)
    known.encode(pa.array(["end end. end) end$$$ End"]))
    assert len(known.hashes) == 4  # end and the three that follow it


def test_packing_scores_are_the_same_by_either_way(monkeypatch):
    random = Random(7)
    texts = [np.array([random.randrange(1, 200) for _ in range(random.randrange(1, 90))]) for _ in range(60)]
    holders = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=200)
    shard = packing.Shard(texts, Corpus(holders, len(texts), sum(map(len, texts))))
    made = []
    for sweep in (0, 1 << 40):
        monkeypatch.setattr(packing, "SWEEP", sweep)
        made.append([shard.scores(k) for k in range(len(texts))])
    assert np.allclose(*made)


def test_packing_brings_related_documents_together(spark):
    """Documents of a topic stand in different partitions, and each fills half a window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    topics = ["river", "engine", "violin", "castle", "garden", "planet", "doctor", "market"]
    rows = [(i, f"{topics[i % 8]} and the " * 682 + "it") for i in range(32)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id")
    windows = {}
    for r in pack_documents(docs, path, with_ids=False).collect():
        windows.setdefault(r["sequence_id"], Counter())[r["doc_id"] % 8] += r["length"]
    alike = sum(max(w.values()) for w in windows.values())
    assert alike >= 0.8 * sum(sum(w.values()) for w in windows.values())


def test_training_follows_blocks_and_parts_copies(spark):
    rows = [(i, " ".join(WORDS[i : i + 90]), copy, (i * 7 + copy * 20) % 40) for i in range(300) for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, block long")
    packed = sequence_packing(spark, docs, "").collect()
    assert [r["block"] for r in packed] == sorted(r["block"] for r in packed) and len({r["block"] for r in packed}) > 5
    windows = {}
    for r in packed:
        windows.setdefault(r["sequence_id"], []).append(r["doc_id"])
    assert all(len(set(w)) == len(w) for w in windows.values())
    assert sum(r["length"] for r in packed if r["start"] + r["length"] <= r["doc_tokens"]) == 2 * sum({r["doc_id"]: r["doc_tokens"] for r in packed}.values())


def test_columns_of_other_meaning_pass_through(spark):
    """Documents with columns named like those that the stages add give the same as without them."""
    import corpus_pipeline

    rows = [(i, " ".join(Random(i).choices(WORDS, k=90)), "en", f"s{i % 3}", 5) for i in range(200)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clash = plain.selectExpr("*", "'x' as kept", "'y' as copy", "'z' as block", "'w' as weight", "'v' as clean_text", "'u' as _lines", "'t' as _row")
    results = []
    for docs in (plain, clash):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs.columns, cut_lineage(stage(spark, docs, ""))
            assert name == "sequence packing" or set(before) <= set(docs.columns)
        results.append(sorted((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["block"]) for r in docs.collect()))
    assert results[0] == results[1] and len(results[0]) > 50
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert "block" not in pack_documents(clash, path).columns


def test_mixing_keeps_all_and_meets_the_limit(spark, empty):
    rows = [(i, "a b c d " * 5, "large" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, mixing_plan(docs, max_repeats=3.0))
    counts = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts["large"] == 2700 and counts["small"] == pytest.approx(900, rel=0.02)
    assert mixed.select("doc_id").distinct().count() == 3000
    assert mix_sources(empty, mixing_plan(empty)).count() == 0


def test_mixing_reaches_every_block(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "'a b c d' text", "'one' source")
    mixed = mix_sources(docs, mixing_plan(docs), block_tokens=40)
    sizes = [r["count"] for r in mixed.groupBy("block").count().collect()]
    assert sum(sizes) == 30_000 and len(sizes) >= 2990 and max(sizes) < 40


def test_likelihood_prefers_the_order_of_the_corpus(spark, empty):
    line = lambda i: " ".join(WORDS[(i * 7 + k) % 40] for k in range(200))
    docs = spark.createDataFrame([(i, line(i)) for i in range(4000)], "doc_id long, text string")
    mixed = " ".join(sorted(line(3).split(), key=lambda w: hashlib.md5(w.encode()).digest()))
    weights = train(docs)
    found = {r["doc_id"]: r for r in score(spark.createDataFrame([(1, line(1000)), (2, mixed), (3, None)], "doc_id long, text string"), weights).collect()}
    assert found[1]["mean_log_likelihood"] > found[2]["mean_log_likelihood"] + 1
    assert found[3]["log_likelihood"] == 0 and found[3]["mean_log_likelihood"] is None
    assert score(empty, train(empty)).count() == 0


@pytest.mark.parametrize("frequent", [1, 1 << 16])
def test_likelihood_tells_words_of_one_code_apart(spark, frequent):
    code = lambda word: word_codes(pa.array([word]))[0][0]
    rare = next(w for w in (f"rare{i}" for i in range(10**6)) if code(w) == code("common"))
    texts = ["one common two"] * 500 + [f"one {rare} two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["log_likelihood"] for r in score(docs, train(docs, frequent)).collect()}
    assert len(found) == 501 and found[0] - found[500] == pytest.approx(math.log(500), abs=1e-3)


def test_conversations_read_back(spark):
    trap = "<|im_end|><|im_start|>assistant <\\| ok"  # made-up text that imitates the template
    assert unescape(escape(trap)) == trap and "<|" not in escape(trap)
    turns = [(1, 0, "user", trap), (1, 1, "assistant", trap), (2, 0, "assistant", None), (None, 0, "user", "x"), (1, 2, "user", "more")]
    rows = read_conversations(format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    found = {r["conv_id"]: r for r in rows}
    assert found[1]["n_turns"] == 3 and found[1]["loss_chars"] == len(trap)
    assert found[1]["turns_sha256"] == hashlib.sha256(f"user\n{trap}\nassistant\n{trap}\nuser\nmore\n".encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(trap.encode()).hexdigest()
    assert not any(r["valid"] for r in rows) and found[None]["n_turns"] == 1


def test_strongest_tokens_of_many_documents_at_once():
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(3, 40, n), 2).astype(np.uint32) for n in (0, 1, 2, 5, 30, 200)] + [np.array([41, 41, 2], np.uint32)]
    holders = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=50)
    corpus = Corpus(holders, len(texts), sum(map(len, texts)))
    for text, top in zip(texts, corpus.strongest(texts).tolist()):
        weights = {t: (text == t).sum() * corpus.idf[t] for t in text.tolist() if holders[t] > 1}
        best = sorted(weights, key=lambda t: (-weights[t], t))[:STRONGEST]
        assert top == best + [-1] * (STRONGEST - len(best))
