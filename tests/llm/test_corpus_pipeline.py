"""The pipeline from documents to packed sequences. All texts are made up."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_the_columns(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8)))
    body = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(6))
    clean = [body() for _ in range(240)]
    copies = [t + "\nOne more line of it." for t in clean[:20]]
    junk = ["### " * 60] * 5 + [None, "", "too short"]
    texts = [t + "\nShared menu line" for t in clean] + copies + junk
    docs = spark.createDataFrame([(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", len(t or ""))
                                  for i, t in enumerate(texts)], DOCS)
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:3]:
        docs = stages[name](spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == set(range(240))
    assert all(rows[i].text == clean[i] and rows[i].n_chars == len(clean[i]) for i in rows)


def test_whole_run(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(60)]
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)], DOCS
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(out.columns)
    assert out.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
    assert out.count() > 0
