"""A mix of sources with given shares of the words, drawn by pivotal dependent rounding.

Every document should be taken as many times as its source needs to reach its target:
usually not a whole number. The whole part is taken as it is. The rest are copy
probabilities, which are rounded in pairs: words' worth of probability moves at random from
one document to the other until one of the two is taken or left for good. The words that
the mix is expected to take never change, so each source ends within one document of its
target.

Pairs meet in a reduction tree. Documents are hashed to blocks of about ``BLOCK``; a block
settles all its documents but one, and these go on to the blocks of the next level, until
each source has one document left, which a last draw settles. A source that holds most
documents only has more blocks. All draws are hashes of the documents and a seed, so a rerun
takes the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from skyledger.llm.text import read_table, row_id, words
from skyledger.sources.scratch import written

BLOCK_BITS = 6
BLOCK = 1 << BLOCK_BITS
MAX_COPIES = 3
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source``, ``size``
    and ``copies`` (rows that each stands for).

    Sources in code-point order, NULL last, weigh ``weights`` in turn. They share the total
    size by weight; no target exceeds ``most`` times its source, and what is cut there goes
    to the others by weight. The table has one row per source.
    """
    total = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size"),
        F.count(F.lit(1)).alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(order) - 1) % len(weights)
    weighed = total.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[rank])
    # Sources reach their limit in the order of limit per weight. Once the next one in that
    # order stays below its limit, it and all later ones share what the full ones leave.
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    first_open = F.when(level * F.col("weight") <= limit, F.struct(
        F.row_number().over(filling).alias("place"), level.alias("level")))
    return (weighed.withColumn("level", first_open)
            .withColumn("level", F.min("level").over(whole)["level"])
            .select("source", "source_size", "n_docs", F.least(
                limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def _draw(seed: int, step: Column, key: Column) -> Column:
    """A number in [0, 1) fixed by the arguments."""
    return F.pmod(F.xxhash64(F.lit(seed), step, key), F.lit(1 << 53)) / float(1 << 53)


def _pair(carry: Column, item: Column, seed: int, level: int) -> Column:
    """Move expected words between two documents until one is settled. ``done`` is the one
    that is, ``left`` the other."""
    p, q, v, w = carry["chance"], item["chance"], carry["words"], item["words"]
    up, down = F.least((1 - p) * v, q * w), F.least(p * v, (1 - q) * w)
    rise = _draw(seed, F.lit(level), F.concat(carry["id"].cast("string"), F.lit("-"),
                                              item["id"].cast("string"))) * (up + down) < down
    with_chance = lambda x, c: F.struct(*[
        (c if n == "chance" else x[n]).alias(n) for n in ("id", "words", "chance")])
    fill, drain = (1 - p) * v <= q * w, p * v <= (1 - q) * w
    carry_done = (rise & fill) | (~rise & drain)
    settled_carry = with_chance(carry, F.when(rise, F.lit(1.0)).otherwise(F.lit(0.0)))
    settled_item = with_chance(item, F.when(rise, F.lit(0.0)).otherwise(F.lit(1.0)))
    moved_item = with_chance(item, F.when(rise, q - up / w).otherwise(q + down / w))
    moved_carry = with_chance(carry, F.when(rise, p + up / v).otherwise(p - down / v))
    return F.struct(F.when(carry_done, moved_item).otherwise(moved_carry).alias("left"),
                    F.when(carry_done, settled_carry).otherwise(settled_item).alias("done"))


def _settle_blocks(items: DataFrame, seed: int, level: int) -> DataFrame:
    """One level of the tree: rows of ``source``, ``block``, ``id``, ``words`` and ``chance``
    come back with ``open`` true for the one of each block that is not settled."""
    item = F.struct("id", "words", "chance")
    blocks = items.groupBy("source", "block").agg(F.sort_array(F.collect_list(item)).alias("items"))

    def step(state: Column, x: Column) -> Column:
        pair = _pair(state["left"], x, seed, level)
        # A pair's result is used twice, so it is bound once by a loop over one value.
        return F.transform(F.array(pair), lambda r: F.struct(
            r["left"].alias("left"),
            F.concat(state["done"], F.array(r["done"])).alias("done")))[0]

    start = F.struct(F.col("items")[0].alias("left"), F.slice("items", 1, 0).alias("done"))
    state = F.aggregate(F.slice("items", 2, F.size("items")), start, step)
    flag = lambda x, is_open: F.struct(x["id"].alias("id"), x["words"].alias("words"),
                                       x["chance"].alias("chance"), F.lit(is_open).alias("open"))
    rows = blocks.select("source", "block", state.alias("state"))
    return rows.select("source", "block", F.explode(F.concat(
        F.transform("state.done", lambda x: flag(x, False)),
        F.array(flag(F.col("state.left"), True)))).alias("x")).select("source", "block", "x.*")


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES,
                   seed: int = 1) -> DataFrame:
    """How often the mix takes each document: ``id`` (:func:`row_id`), ``copies``, ``size``,
    ``rows``, ``source``, ``source_size`` and ``target``.

    ``docs`` needs ``source`` and ``text``. ``size`` is the number of words, 0 for a NULL text.
    Rows that agree in every column count as one document of that many rows, and each row is
    taken ``copies`` times. Documents without words take part with a size of one word, which
    moves no target. An empty table gives no rows.
    """
    sized = written(
        docs.select(row_id(docs).alias("id"), "source", F.size(words(F.col("text"))).alias("size"))
        .groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("copies")), "sizes")
    targets = written(source_targets(sized, weights, most), "targets")
    t = targets.select(F.col("source").alias("t_source"), "source_size", "n_docs", "target")
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    items = (sized.join(t, F.col("source").eqNullSafe(F.col("t_source"))).select(
        "source", "id", (F.greatest(F.col("size"), F.lit(1)) * F.col("copies")).cast("double")
        .alias("words"), "n_docs", F.least(share, F.lit(float(most))).alias("share")))
    # Blocks are prefixes of a hash, so the blocks of a level fall into those of the next.
    bits = F.ceil(F.log2(F.greatest(F.col("n_docs") / BLOCK, F.lit(1.0)))).cast("int")
    spread = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 1)
    tree = items.select(
        "source", "id", "words", (F.col("share") - F.floor("share")).alias("chance"),
        F.floor(spread / F.pow(F.lit(2.0), 63 - bits)).cast("long").alias("block"))

    most_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    levels = 1 + math.ceil(max(0.0, math.log2(max(most_docs, 1) / BLOCK)) / BLOCK_BITS + 1e-9)
    settled = []
    for level in range(levels):
        out = written(_settle_blocks(tree, seed, level), f"level-{level}")
        last = level == levels - 1
        chance = F.when(F.col("open") & (_draw(seed, F.lit(-1), F.col("id")) < F.col("chance")), 1.0)
        settled.append(out.where(F.lit(last) | ~F.col("open")).select(
            "id", F.when(F.col("open"), F.coalesce(chance, F.lit(0.0))).otherwise(
                F.col("chance")).alias("extra")))
        tree = out.where("open").withColumn(
            "block", F.shiftright("block", BLOCK_BITS)).drop("open")
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.union(more)
    return (sized.join(t, F.col("source").eqNullSafe(F.col("t_source"))).join(extra, "id")
            .select("id", (F.floor(F.least(share, F.lit(float(most)))) + F.col("extra")).cast("int")
                    .alias("copies"), F.col("size").cast("long").alias("size"),
                    F.col("copies").alias("rows"), "source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES,
                seed: int = 1) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as :func:`copies_to_take` says."""
    taken = copies_to_take(docs, weights, most, seed).where("copies > 0").select("id", "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       row_id(docs).alias("id"))
    return (rows.join(taken, "id")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words of it
    that the mix takes, repeats counted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ids = docs.select("doc_id", row_id(docs).alias("id"))
    return ids.join(copies_to_take(docs), "id").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
