"""A text-quality classifier from positives and unlabelled text only.

Trusted good documents are the positives; what the web offers is unlabelled, a blend of good
and bad. With the share of good text (the class prior) known, the risk on bad text can be
written as the risk of the blend less that of its good part. The classifier minimises this
unbiased risk, and steps back whenever the estimate for bad text turns negative, which only
overfitting can cause.

Features are frequencies of character-class trigrams (what kinds of characters follow each
other) and how much words repeat. They see the whole text and no other column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.text import read_table

POSITIVES, UNLABELLED = 12_000, 24_000  # most documents that the classifier is fitted on
HIDDEN = 24

#: Character classes, by the characters in each; letters and bytes above 127 come first.
CLASSES = ["", "0123456789", " ", "\t\n\x0b\x0c\r", ".,;:?", "!", "#*$%&|<>", "\"'()-/"]
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = len(CLASSES)
_KINDS = len(CLASSES) + 1
N_FEATURES = _KINDS ** 3 + 4


def text_features(text: str | None) -> np.ndarray:
    """Square roots of trigram shares, then: share of words equal to the one before, distinct
    words and distinct lines as shares, and the log of the length. Empty texts give zeros."""
    data = (text or "").encode()
    out = np.zeros(N_FEATURES, np.float32)
    if not data:
        return out
    kind = _CLASS[np.frombuffer(data, np.uint8)]
    if len(kind) > 2:
        tri = (kind[:-2] * _KINDS + kind[1:-1]) * _KINDS + kind[2:]
        out[:-4] = np.sqrt(np.bincount(tri, minlength=N_FEATURES - 4) / len(tri))
    words, lines = data.split(), data.split(b"\n")
    if words:
        out[-4] = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        out[-3] = len(set(words)) / len(words) ** 0.8
        out[-2] = len(set(lines)) / len(lines)
    out[-1] = np.log1p(len(data)) / 10
    return out


class PositiveUnlabelledNet:
    """One hidden layer, fitted by gradient descent on the non-negative unbiased risk."""

    def __init__(self, prior: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.prior = prior
        self.w = [rng.normal(0, (2 / N_FEATURES) ** 0.5, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN),
                  rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(x @ self.w[0] + self.w[1], 0)
        return hidden, hidden @ self.w[2] + self.w[3][0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The estimated chance that each row is good text."""
        z = self._forward((x - self.mean) / self.scale)[1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def fit(self, good: np.ndarray, blend: np.ndarray, epochs: int = 30, seed: int = 0) -> None:
        rng, decay = np.random.default_rng(seed), 1e-4
        self.mean, self.scale = blend.mean(0), blend.std(0) + 0.02
        m, v, t = [0 * w for w in self.w], [0 * w for w in self.w], 0
        steps = max(10, len(blend) // 256)
        for _ in range(epochs):
            for _ in range(steps):
                p = good[rng.integers(0, len(good), 256)]
                u = blend[rng.integers(0, len(blend), 512)]
                x = (np.concatenate([p, u]) - self.mean) / self.scale
                hidden, z = self._forward(x)
                chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                # Logistic losses: -log(chance) as good, -log(1 - chance) as bad.
                as_bad = -np.log1p(-np.minimum(chance, 1 - 1e-9))
                bad_risk = as_bad[256:].mean() - self.prior * as_bad[:256].mean()
                g = np.empty(len(x))
                if bad_risk >= 0:
                    g[:256] = self.prior * (chance[:256] - 1 - chance[:256]) / 256
                    g[256:] = chance[256:] / 512
                else:  # ascend on the negative part only
                    g[:256], g[256:] = self.prior * chance[:256] / 256, -chance[256:] / 512
                back = np.outer(g, self.w[2]) * (hidden > 0)
                grads = [x.T @ back + decay * self.w[0], back.sum(0), hidden.T @ g, g.sum(keepdims=True)]
                t += 1
                for i, d in enumerate(grads):
                    m[i], v[i] = 0.9 * m[i] + 0.1 * d, 0.999 * v[i] + 0.001 * d * d
                    self.w[i] = self.w[i] - 0.002 * (m[i] / (1 - 0.9 ** t)) / (
                        np.sqrt(v[i] / (1 - 0.999 ** t)) + 1e-8)


def _features(rows: DataFrame) -> DataFrame:
    """``good`` and the ``features`` of ``text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part["good"], pa.array([text_features(t.as_py()) for t in part["text"]],
                                            pa.list_(pa.float32()))], ["good", "features"])
    return rows.select("good", "text").mapInArrow(read, "good boolean, features array<float>")


def train(docs: DataFrame, labels: DataFrame, most_positives: int = POSITIVES,
          most_unlabelled: int = UNLABELLED) -> PositiveUnlabelledNet | None:
    """Fit on ``docs`` (``doc_id``, ``text``), of which ``labels`` (``doc_id``, ``good``) marks
    some. Documents without a label are the unlabelled blend; if there are none, all are.

    The class prior is estimated as the share of good ones among the labelled. The documents
    fitted on are the first of each kind in hash order, up to the given numbers. Without any
    good document there is no classifier.
    """
    known = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(
        F.min("good").alias("good"))
    counts = known.join(docs.select("doc_id"), "doc_id", "left_semi").agg(
        F.count(F.lit(1)), F.count_if("good")).first()
    if not counts[1]:
        return None
    prior = min(0.98, max(0.02, counts[1] / counts[0]))
    ids = docs.select("doc_id").join(known, "doc_id", "left")
    first = lambda rows, n: rows.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    blend = first(ids.where("good is null").select("doc_id"), most_unlabelled)
    if blend.isEmpty():
        blend = first(ids.select("doc_id"), most_unlabelled)
    chosen = first(ids.where("good").select("doc_id"), most_positives).withColumn(
        "good", F.lit(True)).union(blend.withColumn("good", F.lit(False)))
    found = _features(docs.select("doc_id", "text").join(chosen, "doc_id")).toArrow()
    x = np.concatenate([part.flatten().to_numpy() for part in found["features"].chunks]).reshape(
        -1, N_FEATURES)
    good = found["good"].to_numpy()
    del found
    order = np.lexsort(x.T[-8:])  # whatever order the rows arrive in, the same fit
    net = PositiveUnlabelledNet(prior)
    net.fit(x[order[good[order]]], x[order[~good[order]]])
    return net


def score_documents(docs: DataFrame, net: PositiveUnlabelledNet | None) -> DataFrame:
    """``docs`` with ``score``, from ``text`` alone; 0.5 throughout without a classifier."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        if net is None:
            return pd.Series(0.5, index=texts.index)
        return pd.Series(np.concatenate([
            net.score(np.stack([text_features(t) for t in texts[i:i + 512]]))
            for i in range(0, len(texts), 512)] or [np.empty(0)]), index=texts.index)
    return docs.withColumn("score", score("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its score, and whether it belongs to the fifth of the documents, by the
    checksum of the id, that the classifier never learns from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    net = train(docs.where(~held_out), labels.where(~held_out))
    return score_documents(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
