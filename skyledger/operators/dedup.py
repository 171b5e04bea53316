"""Latest row per key."""

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """One row per key: the value columns of the row that sorts last by ``order_cols``.

    Planned as a sort aggregate with ``max_by`` (text has no place in a hash aggregate's
    buffer): each task sorts its rows and collapses repeats before the shuffle, so a key holding a third of all rows costs one partial-aggregate
    entry per task, not a third of the data in one task. NULL values are taken as they
    are. ``order_cols`` must be unique within a key for the choice to be deterministic.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                      F.struct(*[F.col(c) for c in order_cols])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c)
                                                        for c in value_cols])
