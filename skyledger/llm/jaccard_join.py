"""Near-duplicate documents: an n-gram Jaccard self-join with a count-vector R-tree.

Each document is a set of hashed word n-grams. Its n-grams are hashed into ``GROUPS`` groups,
and the number in each group makes it a point. Two sets share at most the sum of the smaller
coordinates, and the corner of an R-tree box bounds that sum for every point in the box, so
whole branches drop out of a search without a look at the sets. Pairs that survive are
verified on the sets themselves.

How the work is spread and kept whole:

* Equal sets are one node, however many documents share them.
* Nodes meet where they agree on a routing key: the hash of all n-grams of a small group.
  Keys are drawn so that a pair at the threshold misses all ``KEYS`` of them about once in a
  million, and more similar pairs hardly ever.
* In two rounds, every node is verified against the node it shares most keys with. That joins
  large families of near copies at a cost in proportion to their size.
* Then an R-tree over each key's nodes finds every pair that is still apart and may be
  similar. Pairs already joined through others are skipped: they can't change the outcome.
* Families whose copies are just too different to link leave many such pairs. They are verified
  together: each node has a home with the others of its most crowded key, and for two homes
  every set is sent once, however many pairs it is in. Only links that join something come back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.text import read_table, row_id
from skyledger.sources.scratch import written

GROUPS = 128        # coordinates of a point
KEYS = 40           # routing keys of a document
KEEP = 0.32         # chance that a pair at the threshold agrees on one key
FANOUT = 32         # entries of an R-tree node
CHUNK = 4096        # nodes of one key searched together
HOME = 2048         # nodes of a home
HOME_SHINGLES = 2_000_000  # ... and n-grams in all
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers; each salt is another hash function."""
    h = (h + np.uint64(salt * 2 + 1)) * _ODD
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's ``width``-word sequences, A-Z in lower
    case. A text with fewer words has one, for all its words; one without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(width, len(h))
    out = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        out = _mix(out + h[i:len(h) - span + 1 + i], i)
    return np.unique(out)


def routing_keys(s: np.ndarray, threshold: float) -> np.ndarray:
    """Keys on which similar sets meet.

    The set is cut into groups that a pair at the threshold both hold unchanged with chance
    ``KEEP``; a key is a group's hash. Partners must cut alike, so the number of groups
    depends on the size rounded up to a power of two, and a set just below such a size also
    gets the keys of the next one. Small sets are cut several times over.
    """
    n = len(s)
    if n * (1 - threshold) < threshold - 1e-9:  # no other set can be similar enough
        return np.empty(0, np.int64)
    classes = [n.bit_length()]
    if n >= threshold * (1 << classes[0]) - 1e-9:
        classes.append(classes[0] + 1)
    keys = []
    for size in classes:
        groups = max(2, round((1 << size) * math.log(threshold) / math.log(KEEP)))
        for cut in range(-(-KEYS // groups)):
            h = _mix(s, 1000 + cut)
            group = (h >> np.uint64(20)) % np.uint64(groups)
            use = group < min(groups, KEYS - cut * groups)
            group, h = group[use], _mix(h[use], 7)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=np.uint64(groups)))
            if len(starts):
                total = np.add.reduceat(h[order], starts)
                keys.append(_mix(total + group[order][starts], size * 64 + cut))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def group_counts(s: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount((_mix(s, 3) >> np.uint64(40)).astype(np.int64) % GROUPS,
                                  minlength=GROUPS), 65535).astype(np.uint16)


def _shared_at_most(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bound on the overlap of points and points or boxes. A full counter bounds nothing."""
    low = np.minimum(a, b)
    return np.where((low == 65535).any(1), np.inf, low.sum(1, dtype=np.int64))


class CountTree:
    """An R-tree over count vectors: every node keeps the upper corner of its box, the
    sizes below it, and the component if all below it share one."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray):
        self.order = np.lexsort((sizes, parts))
        corner, low, high = points[self.order], sizes[self.order], sizes[self.order]
        first, last = parts[self.order], parts[self.order]
        self.levels = [(corner, low, high, first, last)]
        while len(corner) > FANOUT:
            at = np.arange(0, len(corner), FANOUT)
            corner = np.maximum.reduceat(corner, at)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            first, last = np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)
            self.levels.append((corner, low, high, first, last))

    def search(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, point) of different components that may reach the threshold."""
        found = []
        for at in range(0, len(points), 256):
            q = np.arange(at, min(at + 256, len(points)))
            top = len(self.levels[-1][0])
            query, node = np.repeat(q, top), np.tile(np.arange(top), len(q))
            for depth in range(len(self.levels) - 1, -1, -1):
                corner, low, high, first, last = self.levels[depth]
                n = sizes[query]
                ok = ((high[node] >= threshold * n - 1e-9) & (low[node] * threshold <= n + 1e-9)
                      & ((first[node] != parts[query]) | (last[node] != parts[query])))
                query, node = query[ok], node[ok]
                # J >= t means overlap >= t / (1 + t) * (sum of sizes).
                need = threshold / (1 + threshold) * (sizes[query] + low[node]) - 1e-6
                ok = np.concatenate([
                    _shared_at_most(points[query[i:i + 65536]], corner[node[i:i + 65536]])
                    for i in range(0, len(query), 65536)] or [np.empty(0)]) >= need
                query, node = query[ok], node[ok]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query = np.repeat(query, FANOUT)[child < below]
                    node = child[child < below]
            found.append((query, self.order[node]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (
            np.empty(0, np.int64), np.empty(0, np.int64))


# ---- documents to nodes ----------------------------------------------------------------

def document_points(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Per row of ``docs``: ``id``, ``doc_id``, ``n_shingles``, a 128-bit hash of the set
    (``f1``, ``f2``), ``keys`` and ``counts``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, f1, f2, keys, counts = [], [], [], [], []
            for text in batch["text"]:
                s = shingle_set(text.as_py(), width)
                size.append(len(s))
                f1.append(int(_mix(s, 11).sum().view(np.int64)))
                f2.append(int(_mix(s, 12).sum().view(np.int64)))
                keys.append(routing_keys(s, threshold))
                counts.append(group_counts(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["doc_id"], pa.array(size, pa.int64()), pa.array(f1, pa.int64()),
                 pa.array(f2, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(counts, pa.binary())],
                ["id", "doc_id", "n_shingles", "f1", "f2", "keys", "counts"])

    rows = docs.select(row_id(docs).alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(read, "id long, doc_id long, n_shingles long, f1 long, f2 long, "
                                 "keys array<long>, counts binary")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and its ``hashes`` for the rows of ``docs`` whose id is in ``wanted``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array([shingle_set(t.as_py(), width).view(np.int64)
                                             for t in part["text"]], pa.list_(pa.int64()))],
                    ["node", "hashes"])

    rows = docs.select(row_id(docs).alias("node"), "text").join(wanted, "node", "left_semi")
    return rows.mapInArrow(read, "node long, hashes array<long>").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("both", both)
            .where(F.col("both") >= threshold * (F.size("x") + F.size("y") - F.col("both")) - 1e-9)
            .select("a", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``part``, the smallest node it reaches, for every node in ``links``
    (``a``, ``b``). Each step takes the smallest label next to a node, then that label's own
    label, so the steps grow with the logarithm of a component's diameter."""
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("part")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.least("part", "near").alias("to"), F.col("part").alias("was"))
        target = labels.select(F.col("node").alias("to"), F.col("part").alias("further"))
        labels = written(lower.join(target, "to").select(
            "node", F.least("to", "further").alias("part"), "was"), "labels")
        if labels.where("part != was").isEmpty():
            return labels.select("node", "part")
        labels = labels.select("node", "part")


def _merge(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Components after adding links between nodes: ``node``, ``part``."""
    part = lambda side: nodes.select(F.col("node").alias(side), F.col("part").alias(f"{side}_part"))
    between = (links.join(part("a"), "a").join(part("b"), "b").where("a_part != b_part")
               .select(F.col("a_part").alias("a"), F.col("b_part").alias("b")))
    joined = connected_components(between).select(
        F.col("node").alias("part"), F.col("part").alias("whole"))
    return written(nodes.join(joined, "part", "left").select(
        "node", F.coalesce("whole", "part").alias("part")), "parts")


def _apart(routes: DataFrame, parts: DataFrame) -> DataFrame:
    """The routes (``node``, ``key``) of keys whose nodes aren't all joined yet, with ``part``."""
    now = routes.join(parts, "node")
    mixed = (now.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q"),
                                    F.count(F.lit(1)).alias("met"))
             .where("p != q").select("key", "met"))
    return now.join(mixed, "key")


def _closest(routes: DataFrame, turn: int) -> DataFrame:
    """For each node, the leader that it shares most keys with. A key's leader is its first
    node in an order that changes with ``turn``."""
    order = F.struct(F.xxhash64(F.lit(turn), "part"), F.xxhash64(F.lit(turn), "node"), "node")
    leaders = routes.groupBy("key").agg(F.min(order)["node"].alias("leader"))
    met = (routes.join(leaders, "key").where("node != leader")
           .groupBy("node", "leader").agg(F.count(F.lit(1)).alias("shared")))
    return met.groupBy(F.col("node").alias("a")).agg(
        F.max(F.struct("shared", "leader"))["leader"].alias("b"))


def _homes(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``home``: the most crowded key it has, cut to a bounded size."""
    crowded = routes.groupBy("node").agg(F.max(F.struct("met", "key"))["key"].alias("key")).join(
        nodes.select("node", "n_shingles"), "node")
    cuts = crowded.groupBy("key").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / HOME), F.ceil(F.sum("n_shingles") / HOME_SHINGLES)).alias("cuts"))
    return crowded.join(cuts, "key").select(
        "node", F.xxhash64("key", F.pmod(F.xxhash64("node"), "cuts")).alias("home"))


def _by_home(node: np.ndarray, part: np.ndarray, home: np.ndarray, x: np.ndarray,
             y: np.ndarray) -> pd.DataFrame:
    """The pairs of rows ``x`` and ``y``: per two homes ``i`` and ``j``, a row for each node with
    its partners in ``others``, listed with one node of a pair only."""
    x, y = np.where(home[x] <= home[y], x, y), np.where(home[x] <= home[y], y, x)
    order = np.lexsort((node[x], home[y], home[x]))
    x, y = x[order], y[order]
    first = np.flatnonzero((np.diff(node[x], prepend=0) != 0) | (np.diff(home[y], prepend=0) != 0)
                           | (np.arange(len(x)) == 0))
    asked = pd.DataFrame({"i": home[x[first]], "j": home[y[first]], "node": node[x[first]],
                          "part": part[x[first]], "others": np.split(node[y], first[1:])})
    met = pd.DataFrame({"i": home[x], "j": home[y], "node": node[y], "part": part[y]})
    met = met.drop_duplicates()
    return pd.concat([asked, met.assign(others=[[]] * len(met))])


def _search_keys(routes: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs that are apart, meet on a key and may reach the threshold, found by R-trees and
    listed by home (:func:`_by_home`).

    A key with many nodes is cut into chunks, and every two chunks are searched by a task of
    their own. A pair is reported for its smallest common key only.
    """
    chunks = F.ceil(F.col("met") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    spread = (routes.withColumn("chunks", chunks).withColumn("own", own)
              .select("key", "node", "part", "own", F.explode(F.sequence(
                  F.lit(0), F.col("chunks") - 1)).alias("other"))
              .select("key", "node", "part", "own", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    rows = (spread.join(nodes.select("node", "n_shingles", "keys", "counts"), "node")
            .join(_homes(routes, nodes), "node")
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bucket = rows.groupby(["key", "i", "j"], sort=False).ngroup().to_numpy()
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        points = np.frombuffer(b"".join(rows["counts"]), np.uint16).reshape(-1, GROUPS)
        sizes, parts = rows["n_shingles"].to_numpy(), rows["part"].to_numpy()
        own, node, key = rows["own"].to_numpy(), rows["node"].to_numpy(), rows["key"].to_numpy()
        keys = rows["keys"].to_numpy()
        a, b = [], []
        # Keys with few nodes are compared side by side: each row with the next, the one
        # after that, and so on, for all such keys at once.
        count = np.diff(edges)
        small = np.repeat(count <= FANOUT, count)
        for step in range(1, FANOUT):
            x = np.flatnonzero((bucket[:-step] == bucket[step:]) & small[step:])
            if not len(x):
                break
            y = x + step
            low, high = np.minimum(sizes[x], sizes[y]), np.maximum(sizes[x], sizes[y])
            ok = (parts[x] != parts[y]) & (low >= threshold * high - 1e-9)
            x, y = x[ok], y[ok]
            ok = _shared_at_most(points[x], points[y]) >= (
                threshold / (1 + threshold) * (sizes[x] + sizes[y]) - 1e-6)
            a.append(x[ok])
            b.append(y[ok])
        for start, end in zip(edges[:-1][count > FANOUT], edges[1:][count > FANOUT]):
            at = slice(start, end)
            q, p = CountTree(points[at], sizes[at], parts[at]).search(
                points[at], sizes[at], parts[at], threshold)
            ok = q < p
            a.append(q[ok] + start)
            b.append(p[ok] + start)
        x, y = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (a, b))
        # Two chunks: only pairs across them, as each chunk is also searched by itself.
        across = (rows["i"].to_numpy()[x] == rows["j"].to_numpy()[x]) | (own[x] != own[y])
        x, y = x[across], y[across]
        first = np.fromiter((np.intersect1d(keys[p], keys[q]).min() == key[p]
                             for p, q in zip(x, y)), bool, len(x))
        if first.any():
            yield _by_home(node, parts, rows["home"].to_numpy(), x[first], y[first])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None  # the last key may go on in the next batch
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = held[["key", "i", "j"]].iloc[-1]
            open_from = int((held[["key", "i", "j"]] == last).all(axis=1).to_numpy().argmax())
            if open_from:
                yield from pairs(held.iloc[:open_from].reset_index(drop=True))
                held = held.iloc[open_from:].reset_index(drop=True)
        if held is not None and len(held):
            yield from pairs(held)

    return rows.mapInPandas(read, "i long, j long, node long, part long, others array<long>")


def _joining_links(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` among the candidates that reach the threshold: enough to join all that
    they join. Pairs that links found before them already join are not looked at."""
    def verify(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        place = {node: at for at, node in enumerate(held["node"])}
        size = held["hashes"].map(len).to_numpy()
        names, code = np.unique(np.concatenate(held["hashes"].to_numpy()), return_inverse=True)
        codes = np.split(code, size.cumsum()[:-1])
        part, marked, links = held["part"].to_numpy().copy(), np.zeros(len(names), bool), []
        for node, others in zip(asked["node"], asked["others"]):
            a, b = place[node], np.fromiter(map(place.__getitem__, others), np.int64, len(others))
            b = b[part[b] != part[a]]
            if not len(b):
                continue
            marked[codes[a]] = True
            start = size[b].cumsum() - size[b]
            both = np.add.reduceat(marked[np.concatenate([codes[i] for i in b])], start, dtype=int)
            marked[codes[a]] = False
            for i in b[both >= threshold * (size[a] + size[b] - both) - 1e-9]:
                if part[i] != part[a]:
                    part[part == part[i]] = part[a]
                    links.append((node, held["node"].iat[i]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    needed = candidates.select(F.col("i").alias("k"), F.col("j").alias("l"), "node",
                               F.col("part").alias("part")).distinct().join(sets, "node")
    asked = candidates.where(F.size("others") > 0).select(
        "i", "j", F.col("node").alias("node"), F.col("others").alias("others"))
    return asked.groupBy("i", "j").cogroup(needed.groupBy("k", "l")).applyInPandas(
        verify, "a long, b long")


def near_duplicate_classes(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``id`` (:func:`row_id`), ``doc_id``, ``n_shingles``, ``part`` and ``component_id`` for each
    row of ``docs`` (``doc_id``, ``text``). ``component_id`` is the smallest ``doc_id`` reachable
    over pairs whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or
    more. ``part`` is the smallest ``id`` so reachable: unlike a ``doc_id``, it is never NULL for a
    text with words, and no two classes share it.

    Documents without words link with nothing. Rows that repeat are linked by their texts like
    others; a NULL ``doc_id`` is never the smallest, and a component of such rows only has a
    NULL ``component_id``.
    """
    points = written(document_points(docs, width, threshold), "points")
    nodes = written(points.where("n_shingles > 0").groupBy("f1", "f2").agg(
        F.min("id").alias("node"), F.min("doc_id").alias("least"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
        F.first("counts").alias("counts")), "nodes")
    parts = nodes.select("node", F.col("node").alias("part"))
    found = nodes.select("node", F.explode("keys").alias("key"))
    shared = found.groupBy("key").agg(F.min("node").alias("p"), F.max("node").alias("q")).where(
        "p != q").select("key")
    routes = written(found.join(shared, "key"), "routes")
    sets = written(_sets(docs, routes.select("node").distinct(), width), "sets")
    for turn in range(2):
        tried = _closest(_apart(routes, parts), turn)
        parts = _merge(parts, written(_verified(tried, sets, threshold), "links"))
    candidates = written(_search_keys(_apart(routes, parts), nodes, threshold), "candidates")
    parts = _merge(parts, written(_joining_links(candidates, sets, threshold), "links"))

    least = nodes.join(parts, "node")
    smallest = least.groupBy("part").agg(F.min("least").alias("component_id"))
    known = least.select("f1", "f2", "part").join(smallest, "part")
    return (points.select("id", "doc_id", "n_shingles", "f1", "f2").join(known, ["f1", "f2"], "left")
            .select("id", "doc_id", "n_shingles", "part", F.when(F.col("n_shingles") > 0, F.col(
                "component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that with the smallest
    ``doc_id``. Documents without words all stay. Unrelated texts stay too if they share a
    ``doc_id`` or have none."""
    classes = written(near_duplicate_classes(docs, width, threshold), "classes")
    chosen = (classes.where("n_shingles > 0").groupBy("part").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"].alias("id")).select("id"))
    wordless = classes.where("n_shingles = 0").select("id").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       row_id(docs).alias("id"))
    once = rows.join(chosen, "id", "left_semi").dropDuplicates(["id"])
    return once.union(rows.join(wordless, "id", "left_semi")).select("doc.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles and its class of documents with a
    similarity of 85% or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs, 4, 0.85).select("doc_id", "n_shingles", "component_id")
