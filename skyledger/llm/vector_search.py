"""Nearest neighbours from balanced posting lists.

Vectors are dealt to lists around centroids. A vector near the border between lists is stored
in several, so a search needs few. Centroids are fitted on a bounded sample, with a penalty
that keeps lists of similar size; vectors find theirs through an in-memory neighbour graph. A
query ranks all centroids, reads every list whose centroid is at most ``PROBE`` times as far as
the nearest one, and compares exact distances there.

Equal vectors are as near as each other, so of each only the ``k + 1`` smallest ids can ever
be among ``k`` results, and only those are stored. Lists are cut into chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.llm.text import read_table
from skyledger.sources.scratch import written

SAMPLE = 20_000     # vectors that centroids are fitted on
LIST_SIZE = 400     # vectors a list should hold
MOST_LISTS = 4096
COPIES = 6          # lists that store a border vector at most
BORDER = 1.25       # ... if its centroid is at most this many times as far as the nearest
PROBE = 1.6
CHUNK = 4096        # vectors of a list compared in one group


def balanced_centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """``k`` centroids of ``x`` by k-means in which full lists look farther away."""
    rng = np.random.default_rng(seed)
    centres = x[rng.permutation(len(x))[:k]].copy()
    spread = float(x.var(0).sum()) or 1.0
    size = np.full(len(centres), len(x) / len(centres))
    for _ in range(rounds):
        penalty = 0.1 * spread * (size / size.mean() - 1)
        near = np.concatenate([
            ((centres ** 2).sum(1) - 2 * part @ centres.T + penalty).argmin(1)
            for part in np.array_split(x, -(-len(x) // 4096))])
        size = np.bincount(near, minlength=len(centres)).astype(float)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        full = size > 0
        centres[full] = total[full] / size[full, None]
        centres[~full] = x[rng.integers(0, len(x), (~full).sum())]
    return centres


class CentroidGraph:
    """Each centroid knows its nearest others and a few far ones; a search walks from entry
    points to ever nearer centroids, keeping the ``beam`` best seen."""

    def __init__(self, centres: np.ndarray, degree: int = 16, seed: int = 0):
        rng, k = np.random.default_rng(seed), len(centres)
        self.centres = centres
        norm = (centres ** 2).sum(1)
        near = np.concatenate([
            (norm - 2 * part @ centres.T).argsort(1)[:, :degree + 1]
            for part in np.array_split(centres, -(-k // 1024))])
        self.edges = np.concatenate([near, rng.integers(0, k, (k, 4))], 1)
        self.entry = rng.permutation(k)[:16]

    def _distance(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.centres[ids] - x[:, None]) ** 2).sum(2))

    def ranked(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of ``x`` all centroids, nearest first, and their distances."""
        dist = np.sqrt(np.maximum(0, (x ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1)
                                  - 2 * x @ self.centres.T))
        ids = dist.argsort(1, kind="stable")
        return ids, np.take_along_axis(dist, ids, 1)

    def search(self, x: np.ndarray, beam: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Per row of ``x`` the nearest centroids found, nearest first, and their distances;
        places that stay empty have an infinite distance."""
        rows = np.arange(len(x))
        ids = np.tile(self.entry, (len(x), 1))
        dist, seen = self._distance(x, ids), np.zeros(ids.shape, bool)
        while True:
            order = dist.argsort(1, kind="stable")[:, :beam]
            ids, dist, seen = (np.take_along_axis(v, order, 1) for v in (ids, dist, seen))
            fresh = ~seen & np.isfinite(dist)
            if not fresh.any():
                return ids, dist
            at = fresh.argmax(1)
            more = self.edges[ids[rows, at]]
            seen[rows, at] = True
            far = self._distance(x, more)
            known = (more[:, :, None] == ids[:, None]).any(2)
            again = np.triu(np.ones((more.shape[1],) * 2, bool), 1).T
            known |= ((more[:, :, None] == more[:, None]) & again).any(2)
            known |= ~fresh.any(1)[:, None]
            ids = np.concatenate([ids, more], 1)
            dist = np.concatenate([dist, np.where(known, np.inf, far)], 1)
            seen = np.concatenate([seen, np.zeros(more.shape, bool)], 1)


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` in double precision of the rows with an id and a finite vector other
    than zero."""
    rows = vectors.select(F.col("id").cast("long").alias("id"),
                          F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, distance``: for each row of ``queries`` the ``k`` nearest rows of
    ``vectors`` found, other than itself; both have ``id`` and ``vector``.

    Euclidean distance on the given values, in double precision; ties go to the smaller id.
    Rows that repeat an id and vector count once. If there are ``k`` candidates or fewer, all
    are returned. Unusable vectors (see :func:`usable`) take no part. Vectors of different
    lengths have no distance: each length is searched by itself.
    """
    rows, asked = usable(vectors), usable(queries)
    lengths = [r.n for r in asked.select(F.size("vector").alias("n")).distinct().collect()]
    found = rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    for n in sorted(lengths):
        alike = F.size("vector") == n
        found = found.union(nearest_alike(rows.where(alike), asked.where(alike), k))
    return found


def nearest_alike(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """:func:`nearest` for usable vectors of one length."""
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    stored = written(rows.dropDuplicates(["id", "vector"]).withColumn(
        "copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    sample = stored.orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return stored.sparkSession.createDataFrame(
            [], "query_id long, rank int, id long, distance double")
    x = np.stack(sample["vector"].to_numpy())
    graph = CentroidGraph(balanced_centroids(
        x, min(MOST_LISTS, len(x), -(-stored.count() // LIST_SIZE))))
    shared = stored.sparkSession.sparkContext.broadcast(graph)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                ids, dist = shared.value.search(np.stack(part["vector"].to_numpy()), 16)
                use = dist[:, :COPIES] <= BORDER * dist[:, :1]
                row, place = np.nonzero(use)
                yield pd.DataFrame({"list": ids[row, place], "first": place == 0,
                                    "id": part["id"].to_numpy()[row],
                                    "vector": part["vector"].to_numpy()[row]})

    lists = written(stored.mapInPandas(
        deal, "list long, first boolean, id long, vector array<double>"), "lists")
    sizes = lists.groupBy("list").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if("first").alias("own")).toPandas()
    own = np.zeros(len(graph.centres), np.int64)
    chunks = np.zeros(len(graph.centres), np.int64)
    own[sizes["list"]], chunks[sizes["list"]] = sizes["own"], -(-sizes["rows"] // CHUNK)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                ids, dist = shared.value.ranked(np.stack(part["vector"].to_numpy()))
                before = own[ids].cumsum(1) - own[ids]
                # Further lists only count while the nearer ones hold too few vectors.
                use = (dist <= PROBE * dist[:, :1]) | (before <= k)
                row, place = np.nonzero(use & (chunks[ids] > 0))
                for few in range(0, len(row), 16384):
                    r, p = row[few:few + 16384], place[few:few + 16384]
                    yield pd.DataFrame({"list": ids[r, p], "chunks": chunks[ids[r, p]],
                                        "query_id": part["id"].to_numpy()[r],
                                        "query": part["vector"].to_numpy()[r]})

    probes = (asked.dropDuplicates(["id"]).mapInPandas(choose, "list long, chunks long, query_id long, query array<double>")
              .select("list", "query_id", "query", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")))
    count = stored.sparkSession.createDataFrame(pd.DataFrame(
        {"list": np.arange(len(own)), "chunks": np.maximum(chunks, 1)}), "list long, chunks long")
    dealt = lists.join(count, "list").select(
        "list", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "id", "vector")

    def compare(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(held):
            held = held.sort_values("id")
            ids, points = held["id"].to_numpy(), np.stack(held["vector"].to_numpy())
            for query_id, query in zip(queries["query_id"], queries["query"]):
                dist = np.sqrt(((points - query) ** 2).sum(1))
                dist[ids == query_id] = np.inf
                best = dist.argsort(kind="stable")[:k]
                best = best[np.isfinite(dist[best])]
                out.append(pd.DataFrame({"query_id": query_id, "id": ids[best],
                                         "distance": dist[best]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "id": [], "distance": []})

    found = probes.groupBy("list", "chunk").cogroup(dealt.groupBy("list", "chunk")).applyInPandas(
        compare, "query_id long, id long, distance double").distinct()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
