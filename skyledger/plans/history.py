"""Point-in-time reads, restores and change consumption over a table's change log.

The silver passenger table's change log has one row per row change: the six passenger
columns, ``change_action``, ``change_is_update``, the ``query_id`` of the statement and
``committed_at``. It may deliver a change twice, so exact repeats count once. The
statement history says which statement ran when.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.functions import full_name, moment
from skyledger.operators import changes as ch
from skyledger.plans.inputs import table
from skyledger.sources.scratch import scratch_root, written

COLS = schemas.PASSENGER_COLS
TIME = "committed_at"
DELETE_TARGET = "staging.staging_passengers"


def passenger_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with exact repeats removed."""
    return ch.distinct_log(table(spark, data_dir, "passenger_log"))


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "statement_history")


def _ts(value) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def _log_bounds(log: DataFrame):
    row = log.agg(F.min(TIME).alias("lo"), F.max(TIME).alias("hi")).first()
    return row.lo, row.hi


def state_at(log: DataFrame, ts, before: bool = False) -> DataFrame:
    return ch.state_as_of(log, COLS, TIME, ts, before=before)


def as_of_timestamp(spark: SparkSession, data_dir: str, ts="2024-07-01 00:00:00") -> DataFrame:
    """The passenger table at ``ts``, a commit at exactly ``ts`` included. A time before
    the first commit is an error: the table did not exist yet."""
    log, ts = passenger_log(spark, data_dir), _ts(ts)
    first, _ = _log_bounds(log)
    if first is None or ts < first:
        raise ValueError(f"{ts} is before the first commit ({first})")
    return state_at(log, ts)


def as_of_offset(spark: SparkSession, data_dir: str, offset_seconds: int = -3600,
                 now=None) -> DataFrame:
    """The passenger table ``offset_seconds`` from ``now`` (default: the last commit)."""
    log = passenger_log(spark, data_dir)
    now = _ts(now) if now is not None else _log_bounds(log)[1]
    return state_at(log, now + dt.timedelta(seconds=offset_seconds))


def like_regex(pattern: str) -> str:
    """A case-insensitive SQL LIKE pattern with no escape character, as a Java regex
    over the whole text: ``%`` any run of characters, ``_`` exactly one."""
    parts = []
    for ch_ in pattern:
        parts.append(".*" if ch_ == "%" else "." if ch_ == "_" else re.escape(ch_))
    return "(?isu)^" + "".join(parts) + r"\z"


def find_statement_in(history: DataFrame, pattern: str) -> DataFrame:
    """The newest statement whose text matches ``pattern``; ties to the greatest id."""
    return (history.where(F.col("query_text").rlike(like_regex(pattern)))
            .orderBy(F.desc("start_time"), F.desc("query_id")).limit(1)
            .select("query_id", "query_text", "start_time"))


def find_statement(spark: SparkSession, data_dir: str,
                   pattern: str = "%DELETE FROM staging.staging_passengers%") -> DataFrame:
    """Find the newest statement matching a case-insensitive pattern."""
    return find_statement_in(statements(spark, data_dir), pattern)


def last_successful_delete(history: DataFrame):
    """The latest successful statement that deletes from the silver passenger table
    (one row to the driver: its id and start time)."""
    text = F.lower(F.col("query_text"))
    row = (history.where((F.col("execution_status") == "SUCCESS")
                         & text.startswith("delete") & text.contains(DELETE_TARGET))
           .orderBy(F.desc("start_time"), F.desc("query_id")).select("query_id", "start_time")
           .first())
    if row is None:
        raise LookupError("no successful delete on the passenger table")
    return row


def statement(spark: SparkSession, data_dir: str, q: str | None):
    history = statements(spark, data_dir)
    if q is None:
        return last_successful_delete(history)
    row = history.where(F.col("query_id") == q).select("query_id", "start_time").first()
    if row is None:
        raise LookupError(f"statement {q} not found")
    return row


def before_statement(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """The passenger table just before statement ``q`` started (default: the last
    successful delete on it); changes committed from its start on are excluded."""
    stmt = statement(spark, data_dir, q)
    return state_at(passenger_log(spark, data_dir), stmt.start_time, before=True)


def _before_after(spark: SparkSession, data_dir: str, q: str | None):
    log = passenger_log(spark, data_dir)
    stmt = statement(spark, data_dir, q)
    before = state_at(log, stmt.start_time, before=True)
    done = log.where(F.col("query_id") == stmt.query_id).agg(F.max(TIME)).first()[0]
    if done is None:
        raise LookupError(f"statement {stmt.query_id} changed no passenger row")
    return log, stmt, before, state_at(log, done), done


def restore_deleted_literal(spark: SparkSession, data_dir: str, q: str | None = None
                            ) -> DataFrame:
    """Restore by inserting the whole earlier table: surviving rows end up doubled."""
    _, _, before, after, _ = _before_after(spark, data_dir, q)
    return (after.unionByName(before).groupBy(*COLS)
            .agg(F.sum("copies").cast("long").alias("copies")))


def change_feed(spark: SparkSession, data_dir: str, t1="2024-04-01 00:00:00",
                t2="2024-10-01 00:00:00") -> DataFrame:
    """Row changes between the states at ``t1`` and ``t2``."""
    return ch.change_feed(passenger_log(spark, data_dir), COLS, TIME, _ts(t1), _ts(t2))


class ChangeConsumer:
    """A named reader of a change log that remembers how far it has read.

    The offset is a commit time kept in a small Parquet table under ``root``. It moves after
    the consumer's own write succeeds, so a failed consumer re-reads the same changes."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.path, self.name = spark, f"{root.rstrip('/')}/offsets", name

    def offset(self, default=None):
        try:
            rows = (self.spark.read.schema("consumer string, upto timestamp_ntz")
                    .parquet(self.path).where(F.col("consumer") == self.name)
                    .agg(F.max("upto")).first())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return default
        return rows[0] if rows and rows[0] is not None else default

    def read(self, log: DataFrame, upto, default_after=None) -> DataFrame:
        return ch.net_changes(log, COLS, TIME, self.offset(default_after), upto)

    def consume(self, log: DataFrame, upto, write: Callable[[DataFrame], DataFrame],
                default_after=None) -> DataFrame:
        """Hand the changes not yet consumed to ``write``, then move the offset to ``upto``."""
        out = write(self.read(log, upto, default_after))
        self.commit(upto)
        return out

    def commit(self, upto) -> None:
        (self.spark.createDataFrame([(self.name, upto)], "consumer string, upto timestamp_ntz")
         .coalesce(1).write.mode("append").parquet(self.path))


def changes_since(spark: SparkSession, data_dir: str, after="2024-04-01 00:00:00",
                  upto=None, offsets: str | None = None) -> DataFrame:
    """Net changes up to ``upto`` (default: the last commit) that the consumer ``gold`` hasn't
    read, or those after ``after`` on its first read. They are stored, then its offset in the
    folder ``offsets`` (default: a fresh one) moves to ``upto``."""
    log = passenger_log(spark, data_dir)
    upto = _ts(upto) if upto is not None else _log_bounds(log)[1]
    consumer = ChangeConsumer(spark, offsets or scratch_root(spark), "gold")
    return consumer.consume(log, upto, lambda changes: written(changes, "changes"), _ts(after))


def insert_images(spark: SparkSession, data_dir: str, after="2024-04-01 00:00:00",
                  upto=None) -> DataFrame:
    """The inserted side of the net changes in ``(after, upto]``, with copies."""
    log = passenger_log(spark, data_dir)
    upto = _ts(upto) if upto is not None else _log_bounds(log)[1]
    net = ch.net_changes(log, COLS, TIME, _ts(after), upto)
    return (net.where(F.col("change_action") == "INSERT")
            .select(*COLS, F.col("change_count").alias("copies")))


def distinct_passenger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (passenger id, full name, nationality) among inserted log rows."""
    log = table(spark, data_dir, "passenger_log")
    return (log.where(F.col("change_action") == "INSERT")
            .select("passenger_id", full_name(F.col("first_name"), F.col("last_name"))
                    .alias("full_name"), "nationality").distinct())


def changes_per_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement in the log: rows inserted, deleted and updated, with its start."""
    log = passenger_log(spark, data_dir)
    ins, upd = F.col("change_action") == "INSERT", F.col("change_is_update")
    per = log.groupBy("query_id").agg(
        F.count_if(ins & ~upd).alias("inserted"),
        F.count_if((F.col("change_action") == "DELETE") & ~upd).alias("deleted"),
        F.count_if(ins & upd).alias("updated"))
    starts = statements(spark, data_dir).select("query_id", "start_time")
    return per.join(starts, "query_id", "left").select(
        "query_id", "start_time", "inserted", "deleted", "updated")


def passenger_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger row version with the commit it appeared and the one it ended."""
    return ch.version_timeline(passenger_log(spark, data_dir), COLS, TIME)
