"""The passenger dimension kept from the change log, each run reading only what is new.

How far the log has been read is the commit time that the dimension's own commit records. Both
thus become visible in one step: a run that stops before it leaves no trace, and its retry reads
the same changes again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.functions import full_name, moment
from skyledger.operators.changes import distinct_log
from skyledger.operators.dedup import latest_per_key
from skyledger.plans import layers, replay
from skyledger.plans.history import TIME
from skyledger.plans.inputs import new_warehouse, table
from skyledger.sources.scratch import written
from skyledger.sources.tables import Warehouse


@dataclass
class Consumed:
    """What one run read and did."""
    upto: dt.datetime
    inserted_rows: int
    deleted_rows: int
    new_passengers: int


def read_upto(wh: Warehouse) -> dt.datetime | None:
    """The commit time of the last change that the dimension includes."""
    return max((r.commit_time for r in wh.commits(layer="gold")), default=None)


def consume(wh: Warehouse, log: DataFrame, until: dt.datetime | None = None,
            on_write: layers.Hook = None) -> Consumed | None:
    """Upsert the passengers that the log inserted since the last run, up to and including
    ``until`` (default: its end). Returns None, and writes nothing, if there is nothing new.

    Changes are netted per row; of several rows of a passenger the one inserted last counts.
    Deletes remove no passenger. Exact repeats of a change count once.
    """
    after, window = read_upto(wh), F.lit(True)
    if after is not None:
        window = F.col(TIME) > moment(after)
    if until is not None:
        window = window & (F.col(TIME) <= moment(until))
    inserted = F.col("change_action") == "INSERT"
    net = written(distinct_log(log.where(window)).groupBy(*schemas.PASSENGER_COLS).agg(
        F.sum(F.when(inserted, 1).otherwise(-1)).alias("n"), F.max(TIME).alias("last"),
        F.max(F.when(inserted, F.col(TIME))).alias("_inserted_in")), "changes")
    n = F.col("n")
    seen = net.agg(F.max("last").alias("upto"), F.sum(F.greatest(n, F.lit(0))).alias("more"),
                   F.sum(F.greatest(-n, F.lit(0))).alias("less")).first()
    if seen.upto is None:
        return None
    batch = wh.next_batch_id()
    images = net.where(n > 0).select(
        "passenger_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "nationality", "_inserted_in")
    high = layers.upsert_dimension(wh, "dim_passengers", batch, images, "passenger_id",
                                   "passenger_key", ["full_name", "nationality"])
    if on_write is not None:
        on_write("dim_passengers")
    new = wh.spark.read.parquet(wh.partition_path("dim_passengers", batch)).where(
        "change_action = 'INSERT' AND NOT change_is_update").count()
    wh.commit(batch, "gold", ["dim_passengers"], seen.upto, "MERGE INTO core.dim_passengers",
              key_high={"dim_passengers": high})
    return Consumed(seen.upto, seen.more, seen.less, new)


def consume_daily(wh: Warehouse, log: DataFrame) -> list[tuple[dt.date, Consumed]]:
    """What :func:`consume` does in one run after another, each up to the end of a day on which the
    log has commits, for a new dimension: every day has its own batch and offset, but the log is read
    once and the days' rows are written together. They become visible in one step."""
    days = log.groupBy(F.to_date(TIME).alias("day")).agg(F.max(TIME).alias("upto")).orderBy("day").collect()
    if not days:
        return []
    batches = wh.spark.createDataFrame([(i, d.day) for i, d in enumerate(days, 1)], "batch_id long, day date")
    inserted, n = F.col("change_action") == "INSERT", F.col("n")
    net = written(distinct_log(log).withColumn("day", F.to_date(TIME)).join(batches, "day")
                  .groupBy("batch_id", *schemas.PASSENGER_COLS).agg(
                      F.sum(F.when(inserted, 1).otherwise(-1)).alias("n"),
                      F.max(F.when(inserted, F.col(TIME))).alias("_inserted_in")), "changes")
    seen = {r.batch_id: r for r in net.groupBy("batch_id").agg(
        F.sum(F.greatest(n, F.lit(0))).alias("more"), F.sum(F.greatest(-n, F.lit(0))).alias("less")).collect()}
    attrs = ["full_name", "nationality"]
    images = latest_per_key(net.where(n > 0).withColumn("full_name", full_name(
        F.col("first_name"), F.col("last_name"))), ["batch_id", "passenger_id"], ["_inserted_in", *attrs], attrs)
    _, issued, rows = replay.upsert_dimension(wh, "dim_passengers", len(days), images, "passenger_id",
                                              "passenger_key", attrs)
    runs, high = [], 0
    with wh.transaction():
        for i, (day, upto) in enumerate(days, 1):
            high += issued.get(i, 0)
            wh.commit(i, "gold", ["dim_passengers"] if i in rows else [], upto,
                      "MERGE INTO core.dim_passengers", key_high={"dim_passengers": high})
            runs.append((day, Consumed(upto, seen[i].more, seen[i].less, issued.get(i, 0))))
    return runs


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run for each day on which the log has commits: what it read, and the passengers in the
    dimension afterwards."""
    rows, total = [], 0
    for day, run in consume_daily(new_warehouse(spark), table(spark, data_dir, "passenger_log")):
        total += run.new_passengers
        rows.append((day, run.inserted_rows, run.deleted_rows, run.new_passengers, total))
    return spark.createDataFrame(rows, "run_date date, inserted_rows long, deleted_rows long, "
                                       "new_passengers long, dim_rows long")


def dim_passengers_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger dimension after consuming the whole change log in one run."""
    wh = new_warehouse(spark)
    consume(wh, table(spark, data_dir, "passenger_log"))
    return wh.read("dim_passengers")
