"""Near-duplicate classes against a comparison of every pair. All texts are made up."""

import random

import numpy as np
import pytest

from skyledger.llm import jaccard_join as join

DOCS = "doc_id long, text string, id string, part int"


def shingles_by_hand(text, width):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    ws = [w for w in lower.split(" ") if w]
    if not ws:
        return set()
    return {tuple(ws[i:i + width]) for i in range(max(1, len(ws) - width + 1))}


def classes_by_hand(rows, width, percent):
    sets = [shingles_by_hand(t, width) for _, t in rows]
    least = list(range(len(rows)))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                least[root(i)] = root(j)
    found = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            found[root(i)] = min(found.get(root(i), doc_id), doc_id)
    return [(d, len(s), found.get(root(i)), root(i)) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def made_up_rows():
    rng = random.Random(4)
    word = lambda: rng.choice(["Étoile", "lamp", "River", "no-break space", "x"]) + str(
        rng.randrange(3000))
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e f"]
    for length in (12, 25, 60, 200, 900):
        for _ in range(6):  # a text and ever further edits of it, across the threshold
            text = [word() for _ in range(length)]
            texts.append(" ".join(text))
            for _ in range(7):
                for _ in range(max(1, length // 80)):
                    text[rng.randrange(length)] = word()
                texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += ["The same text in many copies of it"] * 40
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (None, "one two"), (3, "a b c d e"), (ids[-1], texts[-1])]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_classes_equal_those_of_all_pairs(spark, width, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], DOCS)
    got = join.near_duplicate_classes(docs, width, percent / 100).select(
        "doc_id", "n_shingles", "component_id").collect()
    order = lambda r: tuple((v is None, v or 0) for v in r)
    want = [row[:3] for row in classes_by_hand(rows, width, percent)]
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_one_document_of_each_class_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], DOCS)
    kept = join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # One for each class, also where two classes have the same smallest id.
    want = {part: c for _, n, c, part in classes_by_hand(rows, 5, 80) if n}.values()
    got = kept.collect()
    assert sorted(r.doc_id for r in got if (r.text or "").split()) == sorted(want)
    assert sum(not (r.text or "").split() for r in got) == 3
    assert join.keep_one_of_each(docs.where("false")).count() == 0


def test_unrelated_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (None, text("c") + " more"),
            (7, text("d")), (7, text("e")), (7, text("f")), (8, text("f"))]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], DOCS)
    kept = [(r.doc_id, r.text.split()[0]) for r in join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=lambda k: k[1]) == [
        (None, "a0"), (None, "b0"), (None, "c0"), (7, "d0"), (7, "e0"), (7, "f0")]


def test_tree_finds_every_pair_that_the_counts_allow():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 400, rng.integers(5, 60)).astype(np.uint64)) for _ in range(300)]
    points = np.stack([join.group_counts(s) for s in sets])
    sizes, parts = np.array([len(s) for s in sets]), np.arange(300)
    found = set(zip(*(x.tolist() for x in join.CountTree(points, sizes, parts).search(
        points, sizes, parts, 0.3))))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            if i != j and both >= 0.3 * (len(a) + len(b) - both):
                assert (i, j) in found
