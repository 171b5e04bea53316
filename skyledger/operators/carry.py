"""Carrying values along the rows of a key, in order, however many rows the key has."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.sources.scratch import written


def in_order(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` stored in ranges of ``keys`` and ``order``, each with the number of its range as
    ``_range``. A key with very many rows is spread over several ranges, one after another."""
    return written(rows.repartitionByRange(*keys, *order)
                   .withColumn("_range", F.spark_partition_id()), "ranges")


def carried(ranges: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
            backwards: bool = False) -> DataFrame:
    """``ranges`` (see :func:`in_order`) with ``name``: the nearest non-NULL ``value`` among the
    rows of the same key before each row, or after it if ``backwards``; NULL if there is none.

    Each range is worked through by itself. What a key hands on from one range to the next is
    one row, and only the key at a range's edge goes on, so these rows are as few as the ranges.
    ``order`` must be unique within a key. Keys are not NULL.
    """
    turned = F.desc if backwards else F.asc
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    end = (F.min_by if backwards else F.max_by)("_value", place)
    past = lambda window, *by: window.orderBy(*[turned(c) for c in by]).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = ranges.withColumn("_value", value)
    ends = rows.groupBy(*keys, "_range").agg(end.alias("_end"))
    starts = (ends.withColumn("_start", F.last("_end", ignorenulls=True).over(
        past(Window.partitionBy(*keys), "_range")))
        .where(F.col("_start").isNotNull()).drop("_end"))
    nearest = F.last("_value", ignorenulls=True).over(past(Window.partitionBy(*keys, "_range"), *order))
    return (rows.join(F.broadcast(starts), [*keys, "_range"], "left")
            .withColumn(name, F.coalesce(nearest, F.col("_start"))).drop("_value", "_start"))
