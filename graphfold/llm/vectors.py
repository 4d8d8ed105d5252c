"""Near-duplicate embeddings by navigable small-world graphs.

The vectors are dealt over shards, each with a hierarchical graph of near
neighbours.  Every distinct vector asks every shard for all vectors within the
wanted cosine.  Searches follow the graph for many vectors at once, with a
beam that widens until an audit against brute force finds enough; found pairs
are checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphfold.llm.components import components
from graphfold.session import cut_lineage

#: Shards of the index at least, and distinct vectors that one shard holds at most, about.
SHARDS, SHARD_ROWS = 8, 1 << 19
#: Neighbours of a vector in the graph, share of vectors that also stand in the next layer, first beam.
NEIGHBOURS, LAYER, BEAM = 16, 16, 32
#: Vectors of each shard that audit its recall, and what they must find.
AUDIT, RECALL = 200, 0.99
#: Vectors searched or inserted together.
TOGETHER = 1024


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    Layer 0 holds all vectors and each further layer a LAYER-th of the one
    below; a search enters at the top and goes down with the best it found.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // LAYER)
        self.layers = [np.full((n, 2 * NEIGHBOURS), -1, np.int32) for n in sizes]
        at = 0
        while at < len(vectors):  # early vectors stand in the higher layers
            to = min(len(vectors), at + min(TOGETHER, max(4 * NEIGHBOURS, at // 2)))
            self._insert(at, to)
            at = to
        self.beam = BEAM

    def _insert(self, at: int, to: int) -> None:
        new = self.vectors[at:to]
        for links in self.layers:
            here = new[: max(0, min(to, len(links)) - at)]
            if not len(here):
                break
            own = here @ here.T
            np.fill_diagonal(own, -2)
            near = np.broadcast_to(np.arange(at, at + len(here)), own.shape)
            if at:
                found, scores = self._layer(links, here, np.zeros((len(here), 1), np.int64), BEAM, at)
                own, near = np.hstack([own, scores]), np.hstack([near, found])
            best = np.argsort(-own, 1)[:, :NEIGHBOURS]
            near, own = np.take_along_axis(near, best, 1), np.take_along_axis(own, best, 1)
            near = np.where(own > -2, near, -1)
            links[at : at + len(here), : near.shape[1]] = near
            self._link_back(links, near, at)

    def _link_back(self, links: np.ndarray, near: np.ndarray, at: int) -> None:
        """Let old vectors point to new ones too, in the half of their places kept for that, the oldest giving way."""
        new, k = np.nonzero(near >= 0)
        old = near[new, k]
        order = np.argsort(old, kind="stable")
        old, new = old[order], new[order] + at
        rank = np.arange(len(old)) - np.searchsorted(old, old)
        place = NEIGHBOURS + (rank + new) % NEIGHBOURS
        links[old, place] = new

    def _layer(self, links: np.ndarray, asked: np.ndarray, entry: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The beam of best vectors of one layer for each asked one, and their cosines."""
        n = len(asked)
        found = np.full((n, beam), -1, np.int64)
        scores = np.full((n, beam), -2, np.float32)
        width = min(entry.shape[1], beam)
        found[:, :width] = entry[:, :width]
        scores[:, :width] = np.einsum("nd,nkd->nk", asked, self.vectors[found[:, :width]])
        scores[found < 0] = -2
        done = found < 0
        active = np.arange(n)
        while len(active):
            step = np.where(done[active], -3, scores[active]).argmax(1)
            more = ~done[active, step]
            active, step = active[more], step[more]
            if not len(active):
                break
            done[active, step] = True
            near = links[found[active, step]].astype(np.int64)
            near[(near[:, :, None] == found[active][:, None, :]).any(2)] = -1
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            cosines = np.einsum("nd,nkd->nk", asked[active], self.vectors[near])
            cosines[near < 0] = -2
            both = np.hstack([scores[active], cosines])
            best = np.argpartition(-both, beam - 1, 1)[:, :beam]
            scores[active] = np.take_along_axis(both, best, 1)
            found[active] = np.take_along_axis(np.hstack([found[active], near]), best, 1)
            seen = np.hstack([done[active], near < 0])
            done[active] = np.take_along_axis(seen, best, 1)
        return found, scores

    def search(self, asked: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(asked, found) positions of pairs with a cosine of about least or more; full beams are widened."""
        asked, open_rows, beam = asked.astype(np.float32), np.arange(len(asked)), self.beam
        entry = np.zeros((len(asked), 1), np.int64)
        for links in self.layers[:0:-1]:
            found, scores = self._layer(links, asked, entry, 4)
            entry = np.take_along_axis(found, scores.argmax(1)[:, None], 1)
        while len(open_rows):
            found, scores = self._layer(self.layers[0], asked[open_rows], entry[open_rows], beam)
            close = (scores >= least - 1e-5) & (found >= 0)
            full = close.all(1) & (beam < len(self.vectors))
            row, k = np.nonzero(close & ~full[:, None])
            yield open_rows[row], found[row, k]
            open_rows, beam = open_rows[full], 2 * beam

    def audit(self, least: float) -> None:
        """Widen the beam until a sample of vectors finds nearly all of its true neighbours."""
        sample = self.vectors[np.linspace(0, len(self.vectors) - 1, min(AUDIT, len(self.vectors))).astype(int)]
        wanted = int((sample @ self.vectors.T >= least).sum())
        while sum(len(a) for a, _ in self.search(sample, least)) < RECALL * wanted and self.beam < len(self.vectors):
            self.beam *= 2


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _linked(least: float) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, names, rows, graph = None, [], [], None
        for batch in batches:
            shards, stored = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False) == 0
            edges = np.flatnonzero(np.diff(shards) | np.diff(stored)) + 1
            for a, b in zip([0, *edges], [*edges, len(shards)]):
                part = batch.slice(a, b - a)
                ids, unit = part.column("id").to_numpy(), _matrix(part.column("unit"))
                if shards[a] != shard:
                    shard, names, rows, graph = shards[a], [], [], None
                if stored[a]:
                    names.append(ids)
                    rows.append(unit)
                    continue
                if graph is None:
                    stored_ids, vectors = np.concatenate(names), np.concatenate(rows)
                    order = np.random.default_rng(9).permutation(len(vectors))
                    stored_ids, vectors = stored_ids[order], vectors[order]
                    graph = Graph(vectors)
                    graph.audit(least)
                for at in range(0, len(unit), TOGETHER):
                    for one, two in graph.search(unit[at : at + TOGETHER], least):
                        one = one + at
                        true = (np.einsum("nd,nd->n", unit[one], vectors[two]) >= least) & (ids[one] != stored_ids[two])
                        one, two = ids[one[true]], stored_ids[two[true]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))], ["a", "b"])

    return run


def near_vectors(table: DataFrame, least: float = 0.95, shards: int = SHARDS) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of table (vec_id, embedding).

    Vectors with a cosine of at least `least` are linked; n_links counts the
    other vectors linked to one, component_id is the smallest vec_id reachable
    and kept marks the vector that has it.  Vectors that are null, zero or hold
    null, NaN or infinite components are linked with nothing; vectors of
    different lengths are never linked.

    Equal vectors are searched once and counted together.  There are `shards`
    shards, more only when they would hold over SHARD_ROWS vectors.
    """
    double = F.col("embedding").cast("array<double>")
    norm = lambda x: F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, b: a + b * b))
    largest = F.array_max(F.transform("_v", F.abs))
    sound = F.forall("_v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (largest > 0)
    rows = table.select("vec_id", double.alias("_v")).withColumn("_v", F.when(sound, F.transform("_v", lambda x: x / largest)))
    rows = cut_lineage(rows.withColumn("_n", norm(F.col("_v"))).select("vec_id", F.transform("_v", lambda x: x / F.col("_n")).alias("unit")))
    rows = rows.withColumn("digest", F.sha2(F.to_json(F.struct("unit")), 256))
    distinct = cut_lineage(rows.where("unit is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("unit").alias("unit")))
    links = None
    for (size,) in distinct.select(F.size("unit")).distinct().collect():
        alike = distinct.where(F.size("unit") == size)
        parts = max(shards, -(-alike.count() // SHARD_ROWS))
        stored = alike.select(F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "unit")
        asked = alike.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("shard"), F.lit(1).alias("asks"), "id", "unit")
        held = asked.join(stored.select("shard").distinct(), "shard", "left_semi")
        dealt = stored.unionByName(held).repartitionByRange(parts, "shard").sortWithinPartitions("shard", "asks")
        found = dealt.mapInArrow(_linked(least), "a long, b long")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = cut_lineage(links.distinct())
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(distinct.select(F.col("id").alias("b"), "n"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    named = distinct.select("digest", "id", "n").join(others, "id", "left").join(components(links), "id", "left")
    named = named.select("digest", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.select("vec_id", F.when(F.col("unit").isNotNull(), F.col("digest")).alias("digest")).join(named, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
