"""Documents packed into training sequences by vector best-fit.

Each document is tokenized and ends with a separator. Documents longer than a sequence are
cut into pieces of full length, the first of which may be shorter. The other pieces are
items with three demands (tokens, documents and attention cost, the square of the length)
and sequences are bins with a capacity for each. Items are placed longest first, each into
the open bin that it fits under every constraint and that scores best: by the weighted
dot product of demand and residual capacity, or by the smallest weighted norm of what would
be left.

Token ids never leave the task that makes them; only piece lengths are shuffled, in blocks of
a bounded number of pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.text import read_table
from skyledger.sources.scratch import written

#: How the vocabulary's makers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
BLOCK = 20_000  # pieces packed together in one task


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. The defaults for documents and cost only bind if lowered."""
    tokens: int = 2048
    documents: int = 2048
    cost: int = 2048 * 2048


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenized_pieces(docs: DataFrame, rank_file: str, length: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids, ids_crc32`` per piece of at most ``length`` tokens.

    A NULL or empty text is the separator alone. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers. ``rank_file`` holds the vocabulary's byte strings and ranks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array(encoding.encode_ordinary(text or "") + [SEPARATOR], "<u4")
                    first = len(ids) % length or length
                    edges = [0, *range(first, len(ids) + 1, length)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, piece, a, b - a, ids[a:b].astype("i4"),
                                     zlib.crc32(ids[a:b].tobytes())))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    id_type = docs.select("doc_id").schema[0].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    fields = pa.schema([("doc_id", to_arrow_type(id_type)), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64())])
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, "
             "ids array<int>, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity(),
             score: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, longest first.

    Demands and residuals are shares of the capacity, weighted by the mean demand, so that
    the scarcest resource counts most. Ties go to the oldest bin. An item that no bin could
    ever hold gets one of its own.
    """
    limit = np.array([capacity.tokens, capacity.documents, capacity.cost], float)
    lengths = np.asarray(lengths, np.int64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths ** 2], 1) / limit
    weight = demand.mean(0) / max(demand.mean(0).max(), 1e-300) if len(lengths) else limit
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((1024, 3))      # residuals of the open bins
    names = np.empty(1024, np.int64)
    filled: list[int] = []
    n_open, slack = 0, 1e-12
    least = demand.min(0) if len(lengths) else limit
    for turn, item in enumerate(np.argsort(-lengths, kind="stable")):
        need = demand[item]
        rest = left[:n_open] - need
        fits = (rest >= -slack).all(1)
        if fits.any():
            value = (rest ** 2 @ weight if score == "norm" else -(left[:n_open] @ (weight * need)))
            at = int(np.where(fits, value, np.inf).argmin())
        else:
            if n_open == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            at, n_open = n_open, n_open + 1
            left[at], names[at] = 1.0, len(filled)
            filled.append(0)
        bins[item], offsets[item] = names[at], filled[names[at]]
        filled[names[at]] += int(lengths[item])
        left[at] -= need
        if turn % 256 == 0:  # bins too full for even the smallest item are closed
            alive = (left[:n_open] >= least - slack).all(1)
            n_open = int(alive.sum())
            left[:n_open], names[:n_open] = left[:len(alive)][alive], names[:len(alive)][alive]
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), score: str = "norm") -> DataFrame:
    """``pieces`` (any columns, with ``length``) with ``sequence_id`` and ``offset``.

    Pieces of full length are sequences by themselves. The others are packed in blocks of
    about ``BLOCK``, so the sequences that stay partly empty are few for each block.
    """
    rows = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") >= capacity.tokens
    blocks = max(1, round(rows.where(~full).count() / BLOCK))
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_row")
        bins, offsets = best_fit(block["length"].to_numpy(), capacity, score)
        return pd.DataFrame({"_row": block["_row"], "offset": offsets,
                             "sequence_id": block["_block"] * 2 ** 32 + bins})

    placed = (rows.where(~full).select("_row", "length", F.pmod(
        F.xxhash64("_row"), F.lit(blocks)).cast("long").alias("_block"))
        .groupBy("_block").applyInPandas(fill, "_row long, offset long, sequence_id long"))
    alone = rows.where(full).select(*columns, (-1 - F.col("_row")).alias("sequence_id"),
                                    F.lit(0).cast("long").alias("offset"))
    return alone.unionByName(rows.drop("sequence_id", "offset").join(placed, "_row")
                             .select(*columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: Capacity = Capacity(), with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them; ``with_ids`` keeps the ids.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. Every row is a
    document of its own, repeated ones and those without an id too.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenized_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity.tokens)
    return pack(pieces if with_ids else pieces.drop("ids"), capacity)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs).select("doc_id", "piece", "start", "length", "ids_crc32",
                                       "sequence_id", "offset")
