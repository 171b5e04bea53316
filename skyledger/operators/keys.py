"""Surrogate keys without a single-partition window."""

from pyspark.sql import DataFrame, Window, functions as F

from skyledger.sources.scratch import CODEC, written


def assign_keys(df: DataFrame, key_col: str, order_cols: list[str], after: int) -> DataFrame:
    """Number the rows ``after + 1, after + 2, ...`` in ``order_cols`` order.

    A global ``row_number()`` would pull every row into one task. Instead the rows are
    range-partitioned and sorted on ``order_cols`` and numbered within their partition
    (``monotonically_increasing_id`` minus the partition's base). Range bounds come from a
    sample, so a second run of the same plan may cut the partitions elsewhere: the
    numbered rows are therefore written once, and both the partition sizes and the keys
    come from that copy. The sizes have one row per partition.
    """
    ranged = written(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                     .withColumn("_part", F.spark_partition_id())
                     .withColumn("_pos", F.monotonically_increasing_id()
                                 - F.shiftleft(F.col("_part").cast("long"), 33)), codec=CODEC)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(key_col, F.lit(after).cast("long") + F.col("_base") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_base"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key issued so far, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)
