"""Queries answered by running the layer jobs into a fresh warehouse and reading it."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.functions import silver_status_message
from skyledger.operators.merge import delete_changes
from skyledger.plans import layers
from skyledger.plans.inputs import (delivery, new_warehouse, last_landing,
                                    warehouse_after_daily_run, warehouse_after_silver,
                                    warehouse_after_replay, accepted_in_load_order)
from skyledger.sources.scratch import small_table
from skyledger.sources.tables import TableDroppedError, Warehouse


def _cols(schema):
    return [f.name for f in schema.fields]


# ---- silver ------------------------------------------------------------------------------

def silver_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver passengers after loading every file: latest attributes per passenger id."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    return wh.read("staging_passengers")


def silver_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver airports after loading every file: latest attributes per airport name."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    return wh.read("staging_airports")


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings after loading every file: appended, dates parsed."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    return wh.read("staging_flight_bookings").select(*_cols(schemas.STAGING_BOOKINGS))


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three silver tables after one silver run over all raw rows."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    return layers.table_sizes(wh, ["staging_passengers", "staging_airports",
                                   "staging_flight_bookings"])


def silver_status_message_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status text of a silver run over everything on an empty warehouse."""
    _, result = warehouse_after_silver(spark, data_dir)
    c = result.counts
    msg = silver_status_message(c["passengers"], c["airports"], c["bookings"])
    return spark.createDataFrame([(msg,)], "message string")


def delete_where(spark: SparkSession, data_dir: str, nationality: str = "Germany") -> DataFrame:
    """Delete the silver passengers of one nationality, recording the removed rows as
    DELETE changes and the statement in the run log; NULL nationalities stay."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    delete_passengers_where(wh, F.col("nationality") == F.lit(nationality),
                            f"DELETE FROM staging.staging_passengers WHERE nationality = "
                            f"'{nationality}'", last_landing(spark, data_dir))
    return wh.read("staging_passengers")


def delete_passengers_where(wh: Warehouse, predicate, statement: str,
                            clock: dt.datetime) -> int:
    """Remove the silver passengers where ``predicate`` is true as one committed batch."""
    batch = wh.next_batch_id()
    wh.write("staging_passengers", batch,
             delete_changes(wh.read("staging_passengers"), predicate, schemas.PASSENGER_COLS))
    wh.commit(batch, "statement", ["staging_passengers"], clock, statement)
    return batch


def restore_deleted_passengers(wh: Warehouse, clock: dt.datetime,
                               pattern: str = "%DELETE FROM staging.staging_passengers%") -> int:
    """Put back the silver passengers that the latest statement matching ``pattern`` removed,
    as one committed batch of inserts, which the next gold run consumes like any others.
    Passengers that survived it or came back since stay single."""
    like = re.compile(".*".join(map(re.escape, pattern.split("%"))), re.S | re.I)
    found = [r.batch_id for r in wh.commits("staging_passengers") if like.fullmatch(r.query_text)]
    if not found:
        raise LookupError(f"no statement matches {pattern}")
    before = wh.read("staging_passengers", below_batch=max(found))
    lost = before.join(wh.read("staging_passengers").select("passenger_id"), "passenger_id",
                       "left_anti")
    batch = wh.next_batch_id()
    wh.write("staging_passengers", batch, lost.withColumn("change_action", F.lit("INSERT"))
             .withColumn("change_is_update", F.lit(False)))
    wh.commit(batch, "statement", ["staging_passengers"], clock,
              "INSERT INTO staging.staging_passengers")
    return batch


# ---- gold --------------------------------------------------------------------------------

def dim_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger dimension after a daily run over every landed file."""
    return warehouse_after_daily_run(spark, data_dir).read("dim_passengers")


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension after a daily run over every landed file."""
    return warehouse_after_daily_run(spark, data_dir).read("dim_airports")


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking fact after a daily run over every landed file."""
    return warehouse_after_daily_run(spark, data_dir).read("fact_bookings").select(*schemas.FACT_COLS)


def unresolved_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings that never reach the fact, and why."""
    wh = warehouse_after_daily_run(spark, data_dir)
    bookings = wh.read("staging_flight_bookings")
    known = wh.read("dim_passengers").select("passenger_id")
    no_airport = bookings.where(F.col("airport_name").isNull()).select(
        "file_name", "line_no", "passenger_id", F.lit("no_airport").alias("reason"))
    no_passenger = (bookings.where(F.col("airport_name").isNotNull())
                    .join(known, "passenger_id", "left_anti")
                    .select("file_name", "line_no", "passenger_id",
                            F.lit("no_passenger").alias("reason")))
    return no_airport.unionByName(no_passenger)


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four gold tables after one gold run over all silver changes."""
    wh = warehouse_after_daily_run(spark, data_dir)
    return layers.table_sizes(wh, ["dim_passengers", "dim_airports", "fact_bookings",
                                   "agg_daily_booking_metrics"])


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's size after one daily run on a fresh warehouse."""
    return layers.table_sizes(warehouse_after_daily_run(spark, data_dir))


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bookings, fact rows and metric totals after a full run, side by side."""
    wh = warehouse_after_daily_run(spark, data_dir)
    silver = wh.read("staging_flight_bookings").count()
    fact = wh.read("fact_bookings").count()
    m = wh.read("agg_daily_booking_metrics").agg(
        F.sum("total_bookings").cast("long").alias("total"),
        F.count(F.lit(1)).alias("groups")).first()
    return spark.createDataFrame(
        [(silver, fact, m.total or 0, m.groups)],
        "silver_bookings bigint, fact_rows bigint, metric_total bigint, metric_groups bigint")


def rerun_after_failure(spark: SparkSession, data_dir: str,
                        fail_after: str = "fact_bookings") -> DataFrame:
    """A daily run stopped right after writing ``fail_after``, then run again: the final
    tables are those of one clean run."""
    wh = new_warehouse(spark)
    dlv, clock = delivery(spark, data_dir), last_landing(spark, data_dir)

    class Stop(RuntimeError):
        pass

    def stop(table: str) -> None:
        if table == fail_after:
            raise Stop(table)

    run_id = "retried-run"
    try:
        layers.daily_run(wh, dlv, clock, on_write=stop, run_id=run_id)
    except Stop:
        pass
    layers.daily_run(Warehouse(spark, wh.root), dlv, clock, run_id=run_id)
    return layers.table_sizes(Warehouse(spark, wh.root))


# ---- runs per landed file -------------------------------------------------------------------

def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table after one daily run per landed file."""
    wh, _ = warehouse_after_replay(spark, data_dir)
    return wh.read("agg_daily_booking_metrics").select(*_cols(schemas.DAILY_METRICS))


def earliest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest refresh stamp in the metrics table after one run per landed file."""
    wh, _ = warehouse_after_replay(spark, data_dir)
    return wh.read("agg_daily_booking_metrics").agg(
        F.min("last_updated").alias("earliest_record"))


def incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics after one run per landed file; equals one run over all files."""
    wh, _ = warehouse_after_replay(spark, data_dir)
    return wh.read("agg_daily_booking_metrics").select(*schemas.METRIC_KEYS, "total_bookings")


def _batch_files(wh: Warehouse) -> DataFrame:
    """Each committed batch with the file whose daily run wrote it (bronze names the
    files it loaded; silver and gold batches belong to the latest bronze before them)."""
    rows, current = [], None
    for r in wh.commits():
        if r.layer == "bronze":
            current = r.note
        rows.append((r.batch_id, current))
    return small_table(wh.spark, sorted(set(rows)), "batch_id bigint, run_file string")


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of one daily run per landed file, each tagged with its file."""
    wh, _ = warehouse_after_replay(spark, data_dir)
    audit = wh.history("audit_log")
    return (audit.join(_batch_files(wh), "batch_id")
            .select(F.col("run_file").alias("file_name"), "procedure_name", "rows_affected",
                    "log_id", "execution_time"))


def daily_metrics_literal_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics upkeep with plain-equality matching, one run per landed file: a group with
    a NULL column never matches, so every run inserts it again."""
    wh, _ = warehouse_after_replay(spark, data_dir, metrics_null_keys="insert")
    files = _batch_files(wh).withColumnRenamed("batch_id", "_written_batch")
    return (wh.read("agg_daily_booking_metrics").join(files, "_written_batch")
            .select(*schemas.METRIC_KEYS, "total_bookings", "run_file"))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger keys after one run per landed file, with the file that first carried
    each passenger: keys grow with that file's load position."""
    wh, _ = warehouse_after_replay(spark, data_dir)
    first = (accepted_in_load_order(spark, data_dir).where(F.col("passenger_id").isNotNull())
             .groupBy("passenger_id")
             .agg(F.min(F.struct("load_seq", "file_name")).alias("_f"))
             .select("passenger_id", F.col("_f.file_name").alias("first_file")))
    return (wh.read("dim_passengers").select("passenger_id", "passenger_key")
            .join(first, "passenger_id", "left"))


def clone_fact_as_of(spark: SparkSession, data_dir: str, ts: dt.datetime | None = None
                     ) -> DataFrame:
    """An independent copy of the fact as it stood at ``ts`` (default: when the middle
    file landed), written as its own table and read back."""
    wh, runs = warehouse_after_replay(spark, data_dir)
    if ts is None:
        ts = runs[math.ceil(len(runs) / 2) - 1].first_landed_at
    dest = f"{wh.root}/clones/fact_bookings"
    clone_table(wh, "fact_bookings", ts, dest)
    return spark.read.parquet(dest).select(*schemas.FACT_COLS)


def clone_table(wh: Warehouse, table: str, ts: dt.datetime, dest: str) -> None:
    """Write ``table`` as of ``ts`` to ``dest`` as a real copy. A time before the first
    commit or after the last is refused."""
    times = [r.commit_time for r in wh.commits(table)]
    if not times or ts < min(times):
        raise ValueError(f"{ts} is before the first commit of {table}")
    if ts > max(r.commit_time for r in wh.commits()):
        raise ValueError(f"{ts} is in the future of this warehouse")
    wh.read(table, upto_time=ts).write.mode("overwrite").parquet(dest)


def fact_as_of_offset(spark: SparkSession, data_dir: str, offset_seconds: int = -3600,
                      now: dt.datetime | None = None) -> DataFrame:
    """The fact as it stood ``offset_seconds`` from ``now`` (default: half an hour after
    the last run)."""
    wh, runs = warehouse_after_replay(spark, data_dir)
    if now is None:
        now = runs[-1].first_landed_at + dt.timedelta(seconds=1800)
    return wh.read("fact_bookings", upto_time=now + dt.timedelta(seconds=offset_seconds)).select(
        *schemas.FACT_COLS)


def undrop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the airport dimension by mistake, check it cannot be read, recover it."""
    wh = warehouse_after_daily_run(spark, data_dir)
    clock = last_landing(spark, data_dir)
    wh.drop("dim_airports", clock)
    try:
        wh.read("dim_airports")
    except TableDroppedError:
        pass
    else:
        raise AssertionError("a dropped table was readable")
    wh.undrop("dim_airports", clock)
    return wh.read("dim_airports")
