"""The trained operators: quality classifier, personal data tagger, vector index. Every text,
address and number is made up for the tests."""

import random
import re

import numpy as np
import pytest

from skyledger.llm import personal_data as personal, quality_classifier as quality, vector_search
from skyledger.llm.char_tagger import CharTagger


# ---- quality -----------------------------------------------------------------------------

def prose(rng):
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9)))
    return " ".join(" ".join(word() for _ in range(rng.randint(4, 12))).capitalize() + "."
                    for _ in range(rng.randint(3, 20)))


def junk(rng):
    return " ".join(rng.choice(["BUY!!!", "$$$", "CLICK", "win", "#1", ">>>"]) for _ in range(
        rng.randint(20, 200)))


def test_positives_and_a_blend_are_enough_to_tell_junk(spark):
    rng = random.Random(8)
    truth = [rng.random() < 0.6 for _ in range(1500)]
    texts = [prose(rng) if good else junk(rng) for good in truth] + [None, "", " "]
    docs = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score double")
    # A third is labelled; of the labels, bad ones only tell the share of good text.
    labels = spark.createDataFrame([(i, truth[i]) for i in range(0, 1500, 3)] + [(None, True), (3, None)],
                                   "doc_id long, good boolean")
    net = quality.train(docs, labels)
    rows = quality.score_documents(docs, net).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id < 1500 and r.doc_id % 3]
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in held_out]) > 0.97


def test_no_good_document_gives_no_classifier(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, False)], "doc_id long, good boolean")
    assert quality.train(docs, labels) is None
    assert {r.score for r in quality.score_documents(docs, None).collect()} == {0.5}
    assert quality.score_documents(docs.where("false"), None).count() == 0


# ---- personal data -----------------------------------------------------------------------

def spans_by_hand(text):
    """The patterns as they are stated, one regular expression for each kind."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda s: 16 <= len(digits(s)) <= 19 and personal.passes_luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, fits in tests
            for m in re.finditer(pattern, text) if fits(m[0])]


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(9)
    parts = ["a", "Zo.", "@", "@x.", "@b-c.de", ".", "..", "1", "25", "255", "256", "0001", "+", "+4", " ", "-",
             "(", ")", "é", "４", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "\n", "%_", "1.2.3"]
    for _ in range(30000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal.pattern_spans(text) == spans_by_hand(text), repr(text)


def test_tagger_adds_other_spellings_and_keeps_the_patterns(spark):
    rng = random.Random(10)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    lead = lambda: prose(rng)[-rng.randint(5, 70):-1]
    usual = [f"{lead()} {name()}@{name()}.com {lead()} +1 {n(3)} {n(3)} {n(4)} {prose(rng)}"
             for _ in range(300)]
    other = [f"{lead()} {name()} at {name()}.com {prose(rng)}" for _ in range(60)]
    plain = [f"In {1900 + i} there were {n(2)},{n(3)} of them. {prose(rng)}" for i in range(60)]
    host = lambda: ".".join(name() for _ in range(7)) + ".org"
    long = [f"{lead()} {name()}.{name()} at {host()} {prose(rng)}" for _ in range(60)]
    texts = usual + other + plain + long + [None, "", "é" * 5000 + " a@b.cd"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, personal_data string")
    rows = sorted(personal.find_personal_data(docs, personal.train_tagger(docs)).collect())
    for r in rows:
        base = [(s.kind, s.start, s.end) for s in r.personal_data if s.by_pattern]
        assert base == spans_by_hand(r.text or "")
    added = [any(not s.by_pattern and s.kind == "email" for s in r.personal_data) for r in rows[300:360]]
    assert np.mean(added) > 0.6
    assert np.mean([len(r.personal_data) > 0 for r in rows[360:420]]) < 0.05
    whole = [any(s.end - s.start > 60 and r.text[s.start:s.end].endswith(".org") for s in r.personal_data)
             for r in rows[420:480]]
    assert np.mean(whole) > 0.6
    assert personal.train_tagger(docs.where("false")) is None


class WordTagger:
    """Labels every run of characters without a space as an address."""

    def decode(self, chars):
        word = chars > 1
        return np.where(word, np.where(np.diff(word, prepend=False, axis=1) & word, 1, 2), 0)


@pytest.mark.parametrize("parts", [1, 4, 6, 12, 40])
def test_spans_of_any_length_run_across_windows(parts):
    value = "first.last[at]" + "department." * parts + "example.org"
    for lead in range(0, 200, 7):
        text = "w " * lead + value + " and so on" * 20
        found = personal.reconciled(text, [], personal.tagger_spans([text], WordTagger())[0])
        assert found == [("email", 2 * lead, 2 * lead + len(value))], lead


def test_tagger_gradient_matches_differences():
    rng = np.random.default_rng(0)
    net = CharTagger(3, size=3, width=2)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    chars, truth = rng.integers(0, 98, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss():
        score, _ = net._scores(chars)
        total = 0.0
        for s, t in zip(score, truth):
            a = s[0]
            for row in s[1:]:
                a = np.log(np.exp(a[:, None] + net.p["move"]).sum(0)) + row
            path = s[np.arange(5), t].sum() + net.p["move"][t[:-1], t[1:]].sum()
            total += np.log(np.exp(a).sum()) - path
        return total / 2

    grad = net._gradients(chars, truth)
    for name, values in net.p.items():
        at = tuple(rng.integers(0, n) for n in values.shape) if name != "embed" else (chars[0, 2], 1)
        values[at] += 1e-4
        up = loss()
        values[at] -= 2e-4
        down = loss()
        values[at] += 1e-4
        assert grad[name][at] == pytest.approx((up - down) / 2e-4, abs=2e-4), name


# ---- vectors -----------------------------------------------------------------------------

def test_search_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (40, 16))
    x = centres[rng.integers(0, 40, 4000)] + rng.normal(0, 0.4, (4000, 16))
    x[100:300] = x[100]  # repeated vectors: ties go to the smaller id
    rows = [(i, [float(v) for v in vector]) for i, vector in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None]),
             (None, [1.0] * 16), (7, rows[7][1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {}
    for r in vector_search.nearest(vectors, vectors.where("id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.distance, r.id)
    assert set(found) == set(range(0, 4000, 50))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        want = [(far[i], i) for i in np.lexsort((np.arange(4000), far)) if i != q][:10]
        mine = [got[k] for k in range(1, 11)]
        assert mine == sorted(mine)
        assert all(d == pytest.approx(far[i], abs=1e-12) for d, i in mine)
        hits += len({i for _, i in mine} & {i for _, i in want})
    assert hits >= 0.95 * 10 * len(found)


def test_hundreds_of_lists_about_equally_near_are_all_read(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 20)
    rng = np.random.default_rng(5)
    ways = rng.normal(0, 1, (300, 32))
    ways /= np.linalg.norm(ways, axis=1)[:, None]
    # Rays around the queries: the nearest points lie on many of them.
    x = np.repeat(ways, 20, 0) * rng.uniform(1, 1.4, (6000, 1))
    queries = rng.normal(0, 0.001, (20, 32))
    frame = lambda rows, first: spark.createDataFrame(
        [(first + i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<double>")
    found = vector_search.nearest(frame(x, 0), frame(queries, 10_000)).collect()
    hits = sum(len({r.id for r in found if r.query_id == 10_000 + i}
                   & set(((x - q) ** 2).sum(1).argsort()[:10].tolist())) for i, q in enumerate(queries))
    assert hits == 10 * len(queries)


def test_search_of_few_vectors_returns_all_others(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "id long, vector array<double>")
    got = vector_search.nearest(rows, rows.where("id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.id, r.distance) for r in got] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    assert vector_search.nearest(rows.where("false"), rows).count() == 0


def test_vectors_of_every_length_find_others_of_their_length(spark):
    rows = spark.createDataFrame([(i, [float(i + 1)] * (2 + i % 3)) for i in range(30)],
                                 "id long, vector array<double>")
    found = vector_search.nearest(rows, rows.where("id < 3"), k=4).collect()
    assert len(found) == 12 and all((r.query_id - r.id) % 3 == 0 for r in found)
