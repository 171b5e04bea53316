"""Integer scores of a set of queries against every row, in blocks.

Vectors are rounded down to whole numbers, so scores are exact and have true ties. Queries are
dealt to blocks of bounded size; each block is broadcast and meets every row where it lies, so
the rows themselves never move. A task keeps the few best rows per query, and those of all
tasks are merged per query.

Vectors may differ in length: a missing component counts as 0. A score that doesn't fit into 64
bits becomes the nearest number that does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_BYTES = 16 << 20      # query vectors broadcast at once
ROWS = 4096                 # rows scored together
LEAST = -(2 ** 63 - 1)      # below every score: no row


def whole_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """``id``, ``vector`` with each component x as floor(``scale`` * x), and the columns
    ``others``. Rows with a NULL in any of them, or a NULL or non-finite component, are left out."""
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    for c in ("id", "vector", *others):
        fine = fine & F.col(c).isNotNull()
    return rows.where(fine).select(F.col("id").cast("long").alias("id"), F.transform(
        F.col("vector").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale)))
    ).alias("vector"), *others)


def one_per_id(queries: DataFrame) -> DataFrame:
    """One row per id: where an id has several, the smallest by vector, then by the rest."""
    rest = [c for c in queries.columns if c not in ("id", "vector")]
    least = F.min(F.struct("vector", *rest)).alias("row")
    return queries.groupBy("id").agg(least).select("id", "row.*")


def query_blocks(queries: DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a stored table of queries, in blocks of about ``BLOCK_BYTES``."""
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = -(-size.n * 8 * max(size.width or 1, 1) // BLOCK_BYTES)
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if len(part):
            yield part.sort_values("id", ignore_index=True)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one array, cut or filled with 0 to ``width`` components."""
    out = np.zeros((len(vectors), width), np.int64)
    size = np.fromiter(map(len, vectors), np.int64, len(vectors))
    if len(vectors) and (size == width).all():
        return np.stack(vectors.to_numpy()).astype(np.int64, copy=False).reshape(out.shape)
    for row, vector in enumerate(vectors):
        out[row, :min(width, len(vector))] = vector[:width]
    return out


def largest_score(a: np.ndarray, b: np.ndarray) -> int:
    """A bound on the size of every inner product of a row of ``a`` and one of ``b``, and of
    every partial sum on the way."""
    top = lambda x: max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return top(a) * top(b) * a.shape[1]


class Best:
    """The ``k`` best rows of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), LEAST, np.int64)
        self.id = np.zeros((queries, k), np.int64)

    def add(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of rows ``ids`` for the queries ``at``; ``LEAST`` means no row."""
        held, k = self.score[at], self.score.shape[1]
        bar = held[:, -1]
        if scores.shape[1] > k:
            bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k])
        query, row = np.nonzero((scores >= bar[:, None]) & (scores > LEAST))
        if not len(query):
            return
        query = np.concatenate([query, np.repeat(np.arange(len(held)), k)])
        score = np.concatenate([scores[query[:len(row)], row], held.ravel()])
        found = np.concatenate([ids[row], self.id[at].ravel()])
        order = np.lexsort((found, -score, query))
        first = order[np.searchsorted(query[order], np.arange(len(held)))[:, None] + np.arange(k)]
        self.score[at], self.id[at] = score[first], found[first]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of every row held."""
        query, place = np.nonzero(self.score > LEAST)
        return query, self.id[query, place], self.score[query, place]


def ranked(found: DataFrame, k: int, *query: str) -> DataFrame:
    """The ``k`` best rows per ``query`` over all tasks, with their ``rank`` from 1."""
    best = Window.partitionBy(*query).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
