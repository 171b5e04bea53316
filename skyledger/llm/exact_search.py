"""Exact top-k search by term-at-a-time accumulation.

Every component of a vector is a term, and its whole-number value the term's weight. A block of
rows is turned into postings: per term, the rows that have it and their weights. A query goes
through its own terms and scatters weight times weight into an array with one score per row of
the block; a partition selection takes its best rows. Every row is scored for every query, so
nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.score_blocks import (
    LEAST, ROWS, Best, largest_score, matrix, one_per_id, query_blocks, ranked, whole_vectors)
from skyledger.llm.text import read_table
from skyledger.sources.scratch import scratch_root, written

TOGETHER = 64               # queries whose score arrays are held at once


class Postings:
    """Per term of a block: which rows have it, and with what weight. A term that most rows
    have is kept as a whole column, zeros included. ``exact`` is the type that no score leaves."""

    def __init__(self, rows: np.ndarray, exact: type):
        self.size, self.exact, self.lists = len(rows), exact, []
        for column in rows.T:
            at = np.flatnonzero(column)
            if 2 * len(at) > len(column):
                self.lists.append((slice(None), column.astype(exact)))
            else:
                self.lists.append((at, column[at].astype(exact)))

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """One array per query with a score for each row, summed one term after another."""
        out = np.zeros((len(queries), self.size), self.exact)
        for query, scores in zip(queries.astype(self.exact), out):
            for term in np.flatnonzero(query):
                at, weights = self.lists[term]
                scores[at] += weights * query[term]
        return out if self.exact is np.int64 else np.clip(out, LEAST + 1, -LEAST).astype(np.int64)


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``queries`` the ``k`` rows of ``rows`` with
    the greatest inner product, other than those with its own id; both have ``id`` and ``vector``.

    Components count as floor(``scale`` * x). Ties go to the smaller id. With fewer than ``k``
    candidates all are returned, and none for an empty table. Rows with a NULL id or vector, or
    a NULL or non-finite component, take no part. A row that is given twice is found twice; an
    id with several queries asks with the smallest vector.
    """
    asked = written(one_per_id(whole_vectors(queries, scale)), "queries")
    candidates, session = whole_vectors(rows, scale), rows.sparkSession
    found = f"{scratch_root(session)}/found"
    schema = "query_id long, id long, score long"
    session.createDataFrame([], schema).write.parquet(found)
    for block in query_blocks(asked):
        width = int(block["vector"].map(len).max())
        shared = session.sparkContext.broadcast(
            (block["id"].to_numpy(), matrix(block["vector"], width)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, vectors = shared.value
            best = Best(len(ids), k)
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    part = batch.iloc[start:start + ROWS]
                    own, held = part["id"].to_numpy(), matrix(part["vector"], vectors.shape[1])
                    # Python's own integers have no limit.
                    fits = largest_score(vectors, held) < -LEAST
                    postings = Postings(held, np.int64 if fits else object)
                    for first in range(0, len(ids), TOGETHER):
                        at = slice(first, first + TOGETHER)
                        scores = postings.scores(vectors[at])
                        scores[ids[at, None] == own] = LEAST
                        best.add(at, scores, own)
            query, row, score = best.rows()
            yield pd.DataFrame({"query_id": ids[query], "id": row, "score": score})

        ranked(candidates.mapInPandas(search, schema), k, "query_id").select(
            "query_id", "id", "score").write.mode("append").parquet(found)
        shared.unpersist()
    return ranked(session.read.schema(schema).parquet(found), k, "query_id").select(
        "query_id", "rank", "id", "score")


def exact_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_matches(rows, rows.where("id % 50 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
