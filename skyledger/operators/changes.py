"""Change logs: net changes, state as of a time, diffs between times, version timelines.

A change log holds a table's rows with ``change_action`` (INSERT or DELETE) and a commit
time. A table's state at time T is the multiset of rows whose INSERTs outnumber their
DELETEs among changes committed at or before T. Everything here is one or two hash
aggregates (or one window per row version), so it scales with the log, not with one key.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.functions.times import moment

ACTION = "change_action"


def _sign(action_col: str = ACTION) -> Column:
    return (F.when(F.col(action_col) == "INSERT", F.lit(1))
            .when(F.col(action_col) == "DELETE", F.lit(-1)).otherwise(F.lit(0)))


def distinct_log(log: DataFrame) -> DataFrame:
    """A log delivered with exact repeats: each distinct change row counts once."""
    return log.distinct()


def net_counts(log: DataFrame, cols: list[str], window: Column | None = None,
               action_col: str = ACTION) -> DataFrame:
    """Per distinct row of ``cols`` (NULL equal to NULL): INSERT rows minus DELETE rows
    among the changes where ``window`` holds, as ``_net``."""
    sign = _sign(action_col)
    if window is not None:
        sign = F.when(window, sign).otherwise(F.lit(0))
    return log.groupBy(*cols).agg(F.sum(sign).cast("long").alias("_net"))


def net_changes(log: DataFrame, cols: list[str], time_col: str, after=None, upto=None,
                action_col: str = ACTION) -> DataFrame:
    """Changes committed in ``(after, upto]``, netted per row: an insert later deleted in
    the window cancels. Rows with ``change_action`` and ``change_count`` = |net|."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(time_col) > moment(after))
    if upto is not None:
        cond = cond & (F.col(time_col) <= moment(upto))
    net = net_counts(log.where(cond), cols, action_col=action_col).where(F.col("_net") != 0)
    return net.select(*cols,
                      F.when(F.col("_net") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
                      .alias("change_action"),
                      F.abs(F.col("_net")).alias("change_count"))


def state_as_of(log: DataFrame, cols: list[str], time_col: str, ts=None, before=False,
                action_col: str = ACTION) -> DataFrame:
    """Rows present at ``ts`` with their ``copies``; a commit at exactly ``ts`` counts
    unless ``before`` is set, which reads the state just before ``ts``."""
    if ts is None:
        scoped = log
    else:
        cmp = F.col(time_col) < moment(ts) if before else F.col(time_col) <= moment(ts)
        scoped = log.where(cmp)
    net = net_counts(scoped, cols, action_col=action_col).where(F.col("_net") > 0)
    return net.select(*cols, F.col("_net").alias("copies"))


def net_weights(log: DataFrame, cols: list[str], action_col: str = ACTION) -> DataFrame:
    """Per distinct row, INSERTs minus DELETEs as ``copies``, keeping every non-zero net
    (a negative one too), so that weights over a log prefix plus the changes after it
    give the same state as the whole log."""
    return (net_counts(log, cols, action_col=action_col).where(F.col("_net") != 0)
            .select(*cols, F.col("_net").alias("copies")))


def state_from_weights(weights: DataFrame, later: DataFrame, cols: list[str],
                       action_col: str = ACTION) -> DataFrame:
    """The state after the log prefix summarised by ``weights`` and the ``later`` changes:
    rows with a positive total, as ``copies``. One hash aggregate over the weights and
    the later changes, whatever the length of the history before them."""
    delta = later.select(*cols, _sign(action_col).cast("long").alias("copies"))
    return (weights.select(*cols, "copies").unionByName(delta).groupBy(*cols)
            .agg(F.sum("copies").cast("long").alias("copies")).where(F.col("copies") > 0))


def expand_copies(state: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per copy, the form a table with repeated rows has."""
    return (state.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies_col))))
            .where(F.col(copies_col) > 0).drop("_copy", copies_col))


def change_feed(log: DataFrame, cols: list[str], time_col: str, t1, t2,
                action_col: str = ACTION) -> DataFrame:
    """What changed between the states at ``t1`` and ``t2``: per row the difference in
    copies, as INSERT or DELETE with ``change_count``. One pass over the log."""
    sign = _sign(action_col)
    at1 = F.sum(F.when(F.col(time_col) <= moment(t1), sign).otherwise(0))
    at2 = F.sum(F.when(F.col(time_col) <= moment(t2), sign).otherwise(0))
    counts = log.groupBy(*cols).agg(at1.alias("_n1"), at2.alias("_n2"))
    diff = (F.greatest(F.col("_n2"), F.lit(0)) - F.greatest(F.col("_n1"), F.lit(0))).cast("long")
    return (counts.withColumn("_m", diff).where(F.col("_m") != 0)
            .select(*cols,
                    F.when(F.col("_m") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
                    .alias("change_action"),
                    F.abs(F.col("_m")).alias("change_count")))


def apply_changes(state: DataFrame, changes: DataFrame, cols: list[str]) -> DataFrame:
    """Apply netted changes (``change_action``, ``change_count``) to a state with
    ``copies``: the inverse of :func:`change_feed`."""
    delta = changes.select(*cols, F.when(F.col("change_action") == "INSERT",
                                         F.col("change_count"))
                           .otherwise(-F.col("change_count")).alias("copies"))
    return (state.select(*cols, "copies").unionByName(delta).groupBy(*cols)
            .agg(F.sum("copies").cast("long").alias("copies")).where(F.col("copies") > 0))


def version_timeline(log: DataFrame, cols: list[str], time_col: str,
                     action_col: str = ACTION) -> DataFrame:
    """Each row version with ``valid_from`` and ``valid_to`` (NULL while still present).

    Net changes per (row, commit time) feed a running total per row version; a version
    is present while the total is positive. A delete and re-insert in one commit nets to
    nothing, so the interval stays unbroken. The window is partitioned by the version, so
    it holds one version's commits, never a whole hot key's history.
    """
    deltas = log.groupBy(*cols, time_col).agg(F.sum(_sign(action_col)).alias("_delta"))
    w = Window.partitionBy(*cols).orderBy(time_col)
    running = (deltas.withColumn("_net", F.sum("_delta").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_present", F.col("_net") > 0))
    flips = (running.withColumn("_was", F.coalesce(F.lag("_present").over(w), F.lit(False)))
             .where(F.col("_present") != F.col("_was")))
    return (flips.withColumn("valid_to", F.lead(time_col).over(w))
            .where(F.col("_present"))
            .select(*cols, F.col(time_col).alias("valid_from"), "valid_to"))
