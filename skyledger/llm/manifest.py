"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Every document is a leaf. The leaves of a source, in order, are hashed three at a time until one
node is left, its subroot; the subroots are hashed likewise into the root. With the digests next
to its way up, a single document can be checked against the root alone.

Levels are built by windows: fixed lags and leads, masked by a node's place among its parent's
children, give its siblings, and the first child of each parent hashes all of them. A window
spans ``CHUNK`` nodes at most, so a source that holds most of the rows is spread like others.
Documents are numbered within their source from range partitions, without a global sort in one
task. Each level's siblings are then handed down to the nodes below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.sources.scratch import written

ARITY = 3
CHUNK = ARITY ** 7          # nodes in one window: whole groups of siblings
STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts one after another."""
    return F.sha2(F.concat(*parts), 256)


def document_digest(*fields: Column) -> Column:
    """The leaf digest of a document: per field its length in bytes, ``:`` and its value, or
    ``-`` for NULL, so that no two documents are written alike."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(f) for f in fields])


def numbered(nodes: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, their place from 0 in their group by ``order``, and ``nodes``, the
    number in the group. Range partitions are numbered one by one; the tasks' counts per group,
    a row each, say where each goes on."""
    keys = [*group, *order]
    ranged = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("task", F.spark_partition_id())
                     .withColumn("row", F.monotonically_increasing_id()), "ranged")
    counts = ranged.groupBy(*group, "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "task", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(
        "before"), F.sum("n").over(whole).alias("nodes"))
    return (ranged.join(starts, [*group, "task"])
            .withColumn("at", F.col("before") + F.col("row") - F.col("first"))
            .drop("task", "row", "first", "before"))


def with_siblings(nodes: DataFrame, group: list[str]) -> DataFrame:
    """One level: each node (``at``, ``nodes``, ``hash``) with the digests of its siblings to the
    ``left`` and ``right``, joined, and on the first child of each parent the ``parent`` hash.
    Where a single node is left, it is the root: it has no siblings and stays as it is."""
    window = Window.partitionBy(*group, F.expr(f"at div {CHUNK}")).orderBy("at")
    slot = F.col("at") % ARITY
    run = F.least(F.lit(ARITY), F.col("nodes") - F.col("at") + slot)
    side = lambda steps, move, there: F.concat(*[
        F.when(there(i), move("hash", i).over(window)).otherwise("") for i in steps])
    left = side(range(ARITY - 1, 0, -1), F.lag, lambda i: slot >= i)
    right = side(range(1, ARITY), F.lead, lambda i: slot + i < run)
    return nodes.withColumns({"left": left, "right": right}).withColumn("parent", F.when(
        slot == 0, F.when(F.col("nodes") > 1, digest(F.col("hash"), F.col("right"))).otherwise(
            F.col("hash"))))


def levels(leaves: DataFrame, group: list[str]) -> list[DataFrame]:
    """Every level of the groups' trees, leaves first, each stored. The last has one node per
    group, the root; a group with fewer levels keeps its root up to there."""
    out = [written(with_siblings(leaves, group), "level")]
    most = out[0].agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        most = -(-most // ARITY)
        above = out[-1].where(F.col("parent").isNotNull()).select(
            *group, F.expr(f"at div {ARITY}").alias("at"),
            F.expr(f"(nodes + {ARITY - 1}) div {ARITY}").alias("nodes"), F.col("parent").alias("hash"))
        out.append(written(with_siblings(above, group), "level"))
    return out


def with_paths(tree: list[DataFrame], group: list[str], above: DataFrame) -> DataFrame:
    """The leaves with ``path``: the siblings on each level up to the root, as (left, right), then
    the group's path in ``above`` (``group``, ``path`` and more columns, which come along)."""
    step = F.when(F.col("nodes") > 1, F.array(F.struct("left", "right"))).otherwise(
        F.array().cast(STEPS))
    paths = above.withColumn("up", F.lit(0).cast("long"))
    for level in reversed(tree):
        nodes = level.withColumn("up", F.expr(f"at div {ARITY}")).withColumn("step", step)
        paths = (nodes.join(paths, [*group, "up"]).withColumn("path", F.concat("step", "path"))
                 .drop("up", "step", "left", "right", "parent", "nodes", "hash")
                 .withColumnRenamed("at", "up"))
    return paths.drop("up")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along the siblings of a path."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["left"], below, s["right"]))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``doc_id``, ``source``, ``leaf`` and more columns, which come along) with
    ``subroot``, ``root`` and ``path``; columns of these names are replaced.

    The leaves of a source ascend by ``doc_id``, NULL first, ties by ``leaf``; rows that repeat
    are leaves of their own. Sources ascend by their bytes, NULL first. A source with one
    document has its leaf as subroot; a single source's subroot is the root. An empty table
    gives an empty manifest.
    """
    group = ["named", "name"]  # a NULL source is a group too, but a join finds no NULL
    kept = leaves.drop("subroot", "root", "path")
    rows = written(kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("doc"), "doc_id",
        F.col("leaf").alias("hash"), F.col("source").isNotNull().alias("named"),
        F.coalesce("source", F.lit("")).alias("name")), "leaves")
    tree = levels(numbered(rows, group, ["doc_id", "hash"]), group)
    subroots = tree[-1].select(*group, "hash", F.col("hash").alias("subroot"), F.lit(0).alias("all"))
    top = levels(numbered(subroots, ["all"], group), ["all"])
    root = top[-1].select("all", F.col("hash").alias("root"), F.array().cast(STEPS).alias("path"))
    sources = written(with_paths(top, ["all"], root).drop("all"), "sources")
    return with_paths(tree, group, sources).select("doc.*", "subroot", "root", "path")
