"""Source mixing, quality verdicts and shared lines on small tables built here. All texts
are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm import line_runs, quality_outliers as quality, source_mixing as mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, stats string, lines int"


def table(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: "en"):
    return spark.createDataFrame(
        [(i, t, lang(i), source(i), len(t or ""), "x", 1) for i, t in enumerate(texts)], DOCS)


def targets_by_hand(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 4, "e": 90, None: 40}
    rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()],
                                 "source string, size long, copies long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    want = targets_by_hand(sizes)
    assert got == pytest.approx(want)


def test_mix_takes_near_target_words_and_repeats_itself(spark):
    rng = random.Random(5)
    texts = ["w " * rng.randint(0, 60) for _ in range(3000)] + [None, "", "same", "same"]
    docs = table(spark, texts, lambda i: None if i % 7 == 0 else "big" if i % 3 else "small")
    runs = [sorted(tuple(r) for r in mixing.copies_to_take(docs).select("id", "copies").collect())
            for _ in range(2)]
    assert runs[0] == runs[1]
    taken, target = defaultdict(int), {}
    for r in mixing.copies_to_take(docs).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size * r["rows"]
        target[r.source] = r.target
    for s in target:
        assert abs(taken[s] - target[s]) <= 61
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    assert words == Counter(taken)


def test_mix_of_repeated_rows_and_of_nothing(spark):
    docs = table(spark, ["one two three"]).union(table(spark, ["one two three"]))
    assert mixing.mix_sources(docs).count() == 2
    assert mixing.mix_sources(docs.where("false")).count() == 0


def lines_by_hand(texts, min_docs):
    key = lambda x: "".join(c.lower() if "A" <= c <= "Z" else c
                            for c in x.strip(" \t\n\x0b\x0c\r"))
    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for ls in split for k in {key(x) for x in ls} if k)
    return ["\n".join(x for x in ls if found[key(x)] < min_docs) for ls in split]


def test_shared_lines_go_from_every_document(spark):
    rng = random.Random(3)
    pool = ["Menu ", " menu", "É top", "é top", "", "  ", "a\tb", "Terms of use\r", "x"] + [
        f"line {i}" for i in range(60)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(80)]
    texts += [None, "", "\n", "\n".join(["menu"] * 50), "only here"] + ["Same text\nmenu"] * 9
    docs = table(spark, texts)
    out = {r.doc_id: r for r in line_runs.drop_shared_lines(docs, min_docs=6).collect()}
    want = lines_by_hand(texts, 6)
    assert [out[i].text for i in range(len(texts))] == want
    assert all(out[i]["lines"].total == len((t or "").split("\n")) for i, t in enumerate(texts))


def test_runs_are_merged_by_level_and_keep_their_counts(spark):
    runs = line_runs.LineRuns(spark, min_docs=5, fan_in=2)
    for batch in range(6):
        runs.add(table(spark, [f"every batch\nbatch {batch}"]))
    assert [len(level) for level in runs.levels] == [0, 1, 1]
    assert runs.common().count() == 1
    runs.add(table(spark, []))
    assert runs.drop_common(table(spark, ["every batch\nnew"])).first().text == "new"


def repeat_words_by_hand(text, width=8):
    ws = text.split()
    seen = defaultdict(list)
    for i in range(len(ws) - width + 1):
        seen[tuple(ws[i:i + width])].append(i)
    return len({i + k for at in seen.values() if len(at) > 1 for i in at for k in range(width)})


def test_text_statistics_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (0, 1, 7, 8, 9, 30, 300)]
    texts += ["x y\nx y\n\n\n #a|b ÀB", "a b c d e f g h " * 2 + "i", None, " \t\n"]
    rows = quality.text_statistics(table(spark, texts)).collect()
    for r in rows:
        t, s = texts[r.doc_id] or "", r["stats"]
        lines = [x for x in t.split("\n") if x.split()]
        assert s.n_words == len(t.split()) and s.word_chars == len("".join(t.split()))
        assert s.n_repeat_words == repeat_words_by_hand(t), t
        assert s.n_dup_lines == len(lines) - len(set(lines))
        assert s.n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert s.n_capitals == sum(c.isupper() for c in t)


def test_odd_documents_are_rejected_and_usual_ones_stay(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(25, 400))).capitalize() + "."
             for _ in range(300)]
    junk = [" ".join(word() + "###" for _ in range(80)) for _ in range(20)] + [
        " ".join(word().upper() for _ in range(90)) for _ in range(20)]
    docs = table(spark, texts + junk + [None, "", "too short"],
                 source=lambda i: None if i % 4 == 0 else "web", lang=lambda i: "en" if i % 5 else None)
    kept = quality.keep_usual(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))
    assert quality.keep_usual(docs.where("false")).count() == 0


def test_robust_estimates_ignore_a_far_cluster(spark):
    rng = np.random.default_rng(0)
    dims = len(quality.NAMES)
    near, far = rng.normal(0, 1, (900, dims)), rng.normal(9, .1, (150, dims))
    rows = [("en", None, [float(v) for v in x]) for x in np.vstack([near, far])]
    points = spark.createDataFrame(
        rows, "lang string, part struct<level:int,source:string>, x array<double>")
    found = quality.robust_estimates(points).first()
    assert np.abs(found.centre).max() < 0.2
    assert all(0.7 < found[f"c_{i}_{i}"] < 1.4 for i in range(dims))


def test_a_value_and_a_null_swapped_are_two_documents(spark):
    """Made-up rows that differ only in which column is NULL stay apart in every operator."""
    docs = spark.createDataFrame([(1, "x", None, None, 1), (1, None, "x", None, 1),
                                  (1, None, None, "x", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    assert mixing.copies_to_take(docs).select("id").distinct().count() == 3
    assert line_runs.drop_shared_lines(docs).count() == 3
