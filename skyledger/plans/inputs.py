"""Reading a warehouse's inputs from a folder of Parquet tables, and building warehouses
from them. Every function takes the folder as an argument."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.sources.stage import TableDelivery, file_load_plan, accepted_rows
from skyledger.sources.tables import Warehouse, scratch_root
from skyledger.plans import layers


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered booking lines as text, one row per data line of a delivered file."""
    return table(spark, data_dir, "booking_feed")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage listing: one row per upload of a file."""
    return table(spark, data_dir, "stage_files").select("file_name", "landed_at")


def delivery(spark: SparkSession, data_dir: str) -> TableDelivery:
    return TableDelivery(feed(spark, data_dir), listing(spark, data_dir))


def accepted_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines (age typed) with ``load_seq`` of their file."""
    plan = file_load_plan(listing(spark, data_dir)).select("file_name", "load_seq")
    return accepted_rows(feed(spark, data_dir)).join(plan, "file_name")


def last_landing(spark: SparkSession, data_dir: str) -> dt.datetime:
    return listing(spark, data_dir).agg(F.max("landed_at")).first()[0]


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_root(spark))


def warehouse_after_daily_run(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse after one daily run over every landed file."""
    wh = new_warehouse(spark)
    layers.daily_run(wh, delivery(spark, data_dir), last_landing(spark, data_dir))
    return wh


def warehouse_after_silver(spark: SparkSession, data_dir: str):
    """A fresh warehouse after bronze and one silver run; returns it and the silver result."""
    wh = new_warehouse(spark)
    clock = last_landing(spark, data_dir)
    layers.load_bronze(wh, delivery(spark, data_dir), clock)
    return wh, layers.process_silver(wh, clock)


def warehouse_after_replay(spark: SparkSession, data_dir: str,
                           metrics_null_keys: str = "match"):
    """A fresh warehouse after one daily run per landed file; returns it and the runs."""
    wh = new_warehouse(spark)
    runs = layers.replay_per_file(wh, delivery(spark, data_dir),
                                  metrics_null_keys=metrics_null_keys)
    return wh, runs
