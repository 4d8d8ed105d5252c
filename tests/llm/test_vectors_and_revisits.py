"""Near vectors against brute force, and resolved captures by hand-made cases."""

from __future__ import annotations

import numpy as np

from graphfold.llm.revisits import canonical_url, resolve_revisits
from graphfold.llm.vectors import near_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 10, 0) + rng.normal(size=(400, 16)) * 0.2
    vectors[7] = vectors[3]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(found[i]["n_links"] for i in range(400)) >= 0.99 * links.sum() > 0
    assert all(found[i]["n_links"] <= links[i] for i in range(400))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(400, 405))


def test_revisits(spark):
    rows = [  # captures made up for the test
        (1, "http://A.example/p?utm_source=x", 100, 200, "ETag: \"a\"\r\nContent-Type: text/html\r\nDate: old"),
        (2, "https://a.example/p/#top", 200, 304, "ETag: W/\"a\"\r\nDate: new\r\nContent-Type: wrong"),
        (3, "http://a.example/p", 90_000, 304, "etag: \"b\""),
        (4, "http://a.example/p", 50, 304, "etag: \"a\""),
        (5, "http://a.example/p", 90_001, 304, "Date: late"),
        (6, None, 90_001, 304, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, s long, status int, http_headers string").selectExpr("*", "timestamp_seconds(s) captured_at")
    found = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert {i: (r["refers_to"], r["outcome"]) for i, r in found.items()} == {
        2: (1, "resolved"), 3: (1, "changed"), 4: (None, "missing"), 5: (1, "unverified"), 6: (None, "missing")
    }
    assert found[2]["headers"] == {"etag": 'W/"a"', "date": "new", "content-type": "text/html"}
    assert resolve_revisits(table.where("false")).count() == 0
