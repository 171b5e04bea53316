"""Exact search, hard negatives and the dataset manifest against plain Python. All rows are made
up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import exact_search, hard_negatives, manifest, score_blocks

VECTORS = "id long, vector array<double>, label int, extra string"


def odd_vectors(seed, n=400, width=6, labels=3):
    """Clustered vectors with many ties, other lengths, repeats, NULLs and infinite values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, width)) * 3
    rows = [(i, [float(x) for x in np.round(centres[i % 7] + rng.normal(size=width) * 0.2, 1)],
             int(rng.integers(labels)), "x") for i in range(n)]
    rows += [(n + i, [1.0] * width, i % labels, None) for i in range(30)]
    rows += [(n + 30, [0.0] * width, 0, ""), (n + 31, [2.0], 1, ""), (n + 32, [1.0] * (width + 2), 1, ""),
             (n + 33, [], 1, ""), (n + 34, None, 1, ""), (None, [1.0] * width, 1, ""),
             (n + 35, [1.0, None], 1, ""), (n + 36, [float("inf")] * width, 1, ""),
             (n + 37, [float("nan")] * width, 1, ""), (n + 38, [3.0] * width, None, "")]
    return rows + [rows[3]]


def whole(rows, labelled):
    """The rows that take part, with whole numbers instead of components."""
    return [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()
            and (label is not None or not labelled)]


def score(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_exact_search_finds_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr(score_blocks, "BLOCK_BYTES", 2000)  # several blocks of queries
    monkeypatch.setattr(score_blocks, "ROWS", 50)
    rows = odd_vectors(1)
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = exact_search.top_matches(table, table.where("id % 10 = 0"), k=4).collect()
    fine = whole(rows, labelled=False)
    expected = []
    for i, q in {i: v for i, v, _ in fine if i % 10 == 0}.items():
        best = sorted((-score(q, v), j) for j, v, _ in fine if j != i)[:4]
        expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_scores_beyond_64_bits_keep_their_order(spark):
    rows = [(1, [1e18, 1.0]), (2, [1e18, 0.0]), (3, [-1e18, 0.0]), (4, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = exact_search.top_matches(table, table.where("id = 1")).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found][0] == (2, 2 ** 63 - 1)
    assert [r.id for r in found] == [2, 4, 3]


@pytest.mark.parametrize("seed", [2, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(score_blocks, "BLOCK_BYTES", 2000)
    rows = odd_vectors(seed)
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = hard_negatives.mine_negatives(table, table.where("id % 9 = 0")).collect()
    fine = whole(rows, labelled=True)
    expected = []
    for i, q, label in {r[0]: r for r in fine if r[0] % 9 == 0}.values():
        order = sorted((-score(q, v), j, other) for j, v, other in fine if j != i)
        for s, p, _ in dict.fromkeys([r for r in order if r[2] == label][:5]):
            fits = [(j, -t) for t, j, other in order
                    if other != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            expected += [(i, p, rank + 1, j, -s, t) for rank, (j, t) in enumerate(fits)]
    assert len(expected) > 100
    assert sorted(map(tuple, found)) == sorted(expected)


def test_angle_bounds_hold_and_exclude(spark):
    rows = spark.createDataFrame(odd_vectors(4), VECTORS).where("label is not null")
    plain = score_blocks.whole_vectors(rows.withColumn("label", rows.label.cast("long")), 256, "label")
    sample = score_blocks.matrix(plain.toPandas()["vector"], 8).astype(float)
    held = hard_negatives.with_angles(plain, hard_negatives.reference_directions(sample)).toPandas()
    own = hard_negatives.Bounded(held, 8)
    low, high = own.score_bounds(slice(None), own)
    exact = own.vector @ own.vector.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high < 0.5 * np.outer(own.norm, own.norm)).mean() > 0.3  # most clusters are told apart


def test_empty_tables_give_no_matches(spark):
    none = spark.createDataFrame([], VECTORS)
    assert exact_search.top_matches(none, none).isEmpty()
    assert hard_negatives.mine_negatives(none, none).isEmpty()


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """The root, and per leaf the siblings on each level."""
    paths, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [hashes[at:at + 3] for at in range(0, len(hashes), 3)]
        for r, run in enumerate(runs):
            for place in range(len(run)):
                for leaf in below[3 * r + place]:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        below = [sum(below[at:at + 3], []) for at in range(0, len(hashes), 3)]
        hashes = [sha(*run) for run in runs]
    return hashes[0], paths


@pytest.mark.parametrize("chunk", [3, 2187])
def test_manifest_equals_a_tree_built_in_python(spark, monkeypatch, chunk):
    monkeypatch.setattr(manifest, "CHUNK", chunk)
    docs = [(i, "hot", f"text {i}", i) for i in range(100)] + [
        (None, "hot", "no id", 1), (7, "hot", "text 7", 7), (7, "hot", "other", 7),
        (1, "one", None, 1), (2, None, "", 2), (3, None, "é\n", 3), (4, "", "empty name", 4)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, nodes long")
    leaf = manifest.document_digest(F.col("doc_id"), F.col("text"))
    found = manifest.dataset_manifest(table.withColumn("leaf", leaf)).withColumn(
        "folded", manifest.folded(leaf, F.col("path")))
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    expected, subroots, trees = [], [], []
    for source in sorted({d[1] for d in docs}, key=lambda s: (s is not None, s or "")):
        leaves = sorted(((d[0] is not None, d[0] or 0, sha(frame(d[0]), frame(d[2]))), d)
                        for d in docs if d[1] == source)
        trees.append(([d for _, d in leaves], [key[2] for key, _ in leaves]))
        subroots.append(tree(trees[-1][1])[0])
    root, above = tree(subroots)
    for (held, hashes), subroot, top in zip(trees, subroots, above):
        for d, h, path in zip(held, hashes, tree(hashes)[1]):
            expected.append((d[0], d[1], d[2], d[3], h, subroot, root, path + top, root))
    key = lambda r: (r[4], str(r[7]))
    got = [tuple(r[:7]) + ([tuple(s) for s in r.path], r.folded) for r in found.collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_manifest_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.dataset_manifest(none).isEmpty()
