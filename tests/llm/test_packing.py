"""Packing: token ids against the vocabulary's own tokenizer, layout of the sequences, and
every constraint. All texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from skyledger.llm import sequence_packing as packing

DOCS = "doc_id long, text string, length int, sequence_id string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    parts = ["word", " the", "  ", "\n\n", "\t", "É", "日本語", "🙂", "it's", "'LL", " 12345", "...", " ",
             " ", "<|endoftext|>", "á", "\x00", "ß", " don't", "\r\n", "x" * 30]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 40, 400, 9000]))) for _ in range(60)]
    return [*enumerate(texts + [None, "", " ", "same", "same"]), (None, "no id"), (7, texts[7])]


def test_pieces_restore_every_document_and_fill_sequences(spark, rows):
    docs = spark.createDataFrame([(d, t, 5, "x") for d, t in rows], DOCS)
    out = packing.pack_documents(docs, with_ids=True).collect()
    reference = tokenizers.Tokenizer.from_file(os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True  # their strings in a text are ordinary text
    want = sorted(reference.encode(t or "", add_special_tokens=False).ids + [0] for _, t in rows)
    # A repeated row gives its pieces twice; each (id, piece, start) then has both copies.
    pieces = defaultdict(list)
    for r in out:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        pieces[r.doc_id, r.piece].append(r)
    got = []
    for (doc_id, piece), found in pieces.items():
        if piece == 0:
            for copy in range(len(found)):
                ids, k = [], 0
                while (doc_id, k) in pieces:
                    part = pieces[doc_id, k][copy]
                    assert part.start == len(ids) and (k == 0 or part.length == 2048)
                    ids, k = ids + part.ids, k + 1
                got.append(ids)
    assert sorted(got) == want
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.1 * sum(r.length for r in out) / 2048 + 1


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_holds_every_capacity(score):
    lengths = np.random.default_rng(1).integers(1, 900, 3000)
    capacity = packing.Capacity(tokens=1000, documents=4, cost=600_000)
    bins, offsets = packing.best_fit(lengths, capacity, score)
    tokens, cost = np.bincount(bins, lengths), np.bincount(bins, lengths ** 2)
    alone = np.bincount(bins) == 1
    assert (tokens <= 1000).all() and (np.bincount(bins) <= 4).all()
    assert ((cost <= 600_000) | alone).all()
    least = max(lengths.sum() / 1000, len(lengths) / 4, np.minimum(lengths ** 2, 600_000).sum() / 600_000)
    assert len(tokens) < 1.25 * least
    for b in range(50):
        at = np.flatnonzero(bins == b)
        at = at[offsets[at].argsort()]
        assert (offsets[at] == np.cumsum(lengths[at]) - lengths[at]).all()


def test_nothing_to_pack(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert len(packing.best_fit(np.array([], int))[0]) == 0
