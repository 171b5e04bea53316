"""Hard negatives for contrastive training, found through stored angles.

Every vector is stored with its angles to a few reference directions. On the sphere, the angle
between two vectors lies between the difference and the sum of their angles to any third
direction. The references thus give an interval for the cosine of a pair, and times both norms
an interval for its score. Only pairs whose interval reaches into the wanted window of scores
are scored, in whole numbers.

Two passes over the rows: the first finds each anchor's positives, the second the rows of other
labels whose score lies in the window that each positive opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from skyledger.llm.score_blocks import (
    LEAST, ROWS, Best, largest_score, matrix, one_per_id, query_blocks, ranked, whole_vectors)
from skyledger.sources.scratch import scratch_root, written

SAMPLE = 2000               # vectors that the reference directions are chosen from
REFERENCES = 8
TOGETHER = 64               # anchors bounded at once
SLACK = 1e-6                # more than any rounding error of a cosine


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of ``sample`` that point as far from each other as possible, one by one."""
    size = np.linalg.norm(sample, axis=1)
    unit = sample[size > 0] / size[size > 0, None]
    if not len(unit):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``rows`` with the ``norm`` of each vector and its ``angles`` to the references. A zero
    vector has angle 0: its norm makes every bound 0."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"], references.shape[1]).astype(float)
            norm = np.fromiter((np.linalg.norm(np.asarray(v, float)) for v in batch["vector"]),
                               float, len(batch))
            cosine = x @ references.T / np.where(norm > 0, norm, 1)[:, None]
            cosine[norm == 0] = 1
            yield batch.assign(norm=norm, angles=list(np.arccos(np.clip(cosine, -1, 1))))

    return rows.mapInPandas(measure, "id long, vector array<long>, label long, norm double, "
                                     "angles array<double>")


class Bounded:
    """Vectors with their norms, and the cosines and sines of their angles to the references."""

    def __init__(self, rows: pd.DataFrame, width: int):
        angles = np.stack(rows["angles"].to_numpy())
        self.id, self.label = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vector, self.norm = matrix(rows["vector"], width), rows["norm"].to_numpy()
        self.cos, self.sin = np.cos(angles), np.sin(angles)

    def score_bounds(self, at: slice, rows: Bounded) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each pair of an own row in ``at`` and a row of
        ``rows`` can have: cos(a + b) and cos(a - b) for every reference, the tightest counts."""
        low = np.full((len(self.norm[at]), len(rows.norm)), -1.0)
        high = -low
        for r in range(self.cos.shape[1]):
            along = self.cos[at, r, None] * rows.cos[:, r]
            across = self.sin[at, r, None] * rows.sin[:, r]
            np.maximum(low, along - across, out=low)
            np.minimum(high, along + across, out=high)
        norms = self.norm[at, None] * rows.norm
        return (low - SLACK) * norms - 1, (high + SLACK) * norms + 1

    def scores(self, at: slice, rows: Bounded, wanted: np.ndarray) -> np.ndarray:
        """The whole-number scores of the ``wanted`` pairs, and ``LEAST`` elsewhere."""
        out = np.full(wanted.shape, LEAST, np.int64)
        some = np.flatnonzero(wanted.any(0))
        if len(some):
            a, b = self.vector[at], rows.vector[some]
            top = largest_score(a, b)
            if top < 2 ** 53:  # doubles hold every partial sum exactly
                found = (a.astype(float) @ b.T.astype(float)).astype(np.int64)
            elif top < -LEAST:
                found = a @ b.T
            else:
                found = np.clip(a.astype(object) @ b.T.astype(object), LEAST + 1, -LEAST).astype(
                    np.int64)
            out[:, some] = np.where(wanted[:, some], found, LEAST)
        return out


def search_blocks(rows: DataFrame, anchors: DataFrame, k: int, query: list[str], schema: str,
                  find: Callable[[pd.DataFrame, Iterator[Bounded], int], pd.DataFrame]) -> DataFrame:
    """Run ``find(anchors, rows, width)`` on every block of anchors and every task's rows, and
    keep the ``k`` best rows per ``query``."""
    session, path = rows.sparkSession, f"{scratch_root(rows.sparkSession)}/found"
    session.createDataFrame([], schema).write.parquet(path)
    for block in query_blocks(anchors):
        shared = session.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            width = int(shared.value["vector"].map(len).max())
            parts = (Bounded(batch.iloc[at:at + ROWS], width)
                     for batch in batches for at in range(0, len(batch), ROWS))
            yield find(shared.value, parts, width)

        ranked(rows.mapInPandas(search, schema), k, *query).drop("rank").write.mode(
            "append").parquet(path)
        shared.unpersist()
    return ranked(session.read.schema(schema).parquet(path), k, *query)


def mine_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` have ``id``, ``vector`` and ``label``. Components count as
    floor(``scale`` * x), a score is an inner product, higher scores come first and ties go to
    the smaller id. An anchor's positives are its first ``positives`` other rows of the same
    label. For each of them, the first ``negatives`` rows of other labels are returned that
    score from ``low`` to ``high`` percent of the positive; there are none if it scores below 0.

    Rows with a NULL id, label or vector, or a NULL or non-finite component, take no part. A row
    that is given twice is found twice; an id with several anchors asks with the smallest vector.
    An empty table gives no rows.
    """
    as_long = lambda df: df.withColumn("label", F.col("label").cast("long"))
    plain = whole_vectors(as_long(rows), scale, "label")
    sample = plain.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(SAMPLE).toPandas()
    width = int(sample["vector"].map(len).max()) if len(sample) else 0
    references = reference_directions(matrix(sample["vector"], max(width, 1)).astype(float)) \
        if len(sample) else np.eye(1)
    stored = written(with_angles(plain, references), "angles")
    asked = written(with_angles(one_per_id(whole_vectors(as_long(anchors), scale, "label")),
                                references), "anchors")

    def find_positives(block: pd.DataFrame, parts: Iterator[Bounded], width: int) -> pd.DataFrame:
        own, best = Bounded(block, width), Best(len(block), positives)
        for part in parts:
            for start in range(0, len(block), TOGETHER):
                at = slice(start, start + TOGETHER)
                _, most = own.score_bounds(at, part)
                wanted = ((own.label[at, None] == part.label) & (own.id[at, None] != part.id)
                          & (most >= best.score[at, -1:]))
                best.add(at, own.scores(at, part, wanted), part.id)
        query, row, score = best.rows()
        return pd.DataFrame({"anchor_id": own.id[query], "id": row, "score": score})

    chosen = search_blocks(stored, asked, positives, ["anchor_id"],
                           "anchor_id long, id long, score long", find_positives)
    chosen = chosen.drop("rank").distinct().groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    opened = written(asked.join(chosen, "id").select(
        "*", F.col("positives.id").alias("positive_id"), F.col("positives.score").alias(
            "positive_score")).drop("positives"), "windows")

    def find_negatives(block: pd.DataFrame, parts: Iterator[Bounded], width: int) -> pd.DataFrame:
        own = Bounded(block, width)
        score = np.full((len(block), positives), -1, np.int64)  # no positive: an empty window
        for line, held in enumerate(block["positive_score"]):
            score[line, :len(held)] = held
        of = matrix(block["positive_id"], positives)
        # Whole numbers n with low * score <= 100 * n <= high * score.
        least = np.array([[-(-low * int(s) // 100) for s in line] for line in score])
        most = np.array([[high * int(s) // 100 for s in line] for line in score])
        least[score < 0], most[score < 0] = 0, -1
        best = [Best(len(block), negatives) for _ in range(positives)]
        for part in parts:
            for start in range(0, len(block), TOGETHER):
                at = slice(start, start + TOGETHER)
                low_bound, high_bound = own.score_bounds(at, part)
                other = own.label[at, None] != part.label
                into = np.zeros(other.shape, bool)
                for p in range(positives):
                    into |= (high_bound >= least[at, p, None]) & (low_bound <= most[at, p, None])
                scores = own.scores(at, part, other & into)
                for p in range(positives):
                    fits = (scores >= least[at, p, None]) & (scores <= most[at, p, None])
                    best[p].add(at, np.where(fits, scores, LEAST), part.id)
        out = []
        for p in range(positives):
            query, row, found = best[p].rows()
            out.append(pd.DataFrame({"anchor_id": own.id[query], "positive_id": of[query, p],
                                     "positive_score": score[query, p], "id": row, "score": found}))
        return pd.concat(out)

    mined = search_blocks(stored, opened, negatives, ["anchor_id", "positive_id", "positive_score"],
                          "anchor_id long, positive_id long, positive_score long, id long, score long",
                          find_negatives)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))

