"""Session zones, malformed lines, restores and new checkpoints. All delivered lines are made
up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import history, inputs, layers, reports, warehouse
from skyledger.sources.stage import StageDelivery

from helpers import rows_of


@pytest.fixture(params=["America/Los_Angeles", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_every_zone_loads_every_file_and_reads_the_same_times(spark, small, zone):
    wh = inputs.new_warehouse(spark)
    last = inputs.last_landing(spark, small)
    layers.load_bronze(wh, inputs.delivery(spark, small), last)
    assert wh.read("loaded_files").count() == inputs.listing(spark, small).select(
        "file_name").distinct().count()
    there = [rows_of(history.as_of_timestamp(spark, small)),
             rows_of(reports.statement_activity_daily(spark, small))]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert there == [rows_of(history.as_of_timestamp(spark, small)),
                     rows_of(reports.statement_activity_daily(spark, small))]


def line(passenger, age="30"):
    values = {"passenger_id": passenger, "first_name": "A, \"B\"", "age": age, "airport_name": "X"}
    return ",".join('"' + values[f].replace('"', '""') + '"' if f in values else ""
                    for f in schemas.FEED_FIELDS)


def deliver(folder, name, lines, landed):
    path = folder / name
    path.write_text("\n".join([",".join(schemas.FEED_FIELDS), *lines]) + "\n")
    os.utime(path, (landed, landed))


def test_lines_with_other_fields_are_set_aside(spark, tmp_path):
    broken = line("p6").replace("A, ", "A,,\n, ")  # commas and a line break inside quotes
    lines = [line("p1"), "p2,only two", line("p3") + ",one more", line("p4", "4.5"), broken,
             broken.rsplit(",", 1)[0], broken + ',"x\ny"', line("p5")]
    deliver(tmp_path, "a.csv", lines, 1_700_000_000)
    deliver(tmp_path, "empty.csv", [], 1_700_000_000)
    clock = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame([("a.csv", clock), ("empty.csv", clock)],
                                    "file_name string, landed_at timestamp_ntz")
    wh = inputs.new_warehouse(spark)
    layers.load_bronze(wh, StageDelivery(spark, str(tmp_path), listing), clock)
    raw = wh.read("raw_airline_data").orderBy("line_no").collect()
    assert [(r.line_no, r.passenger_id, r.first_name) for r in raw] == [
        (1, "p1", 'A, "B"'), (5, "p6", 'A,,\n, "B"'), (8, "p5", 'A, "B"')]
    rejects = wh.read("rejected_rows").orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.line_text) for r in rejects] == [
        (n, reason, lines[n - 1]) for n, reason in [
            (2, layers.TOO_FEW), (3, layers.TOO_MANY), (4, layers.BAD_AGE), (6, layers.TOO_FEW),
            (7, layers.TOO_MANY)]]
    assert {tuple(r) for r in layers.load_outcome(wh).collect()} == {
        ("a.csv", 8, 3, 2, 2, 1, 2), ("empty.csv", 0, 0, 0, 0, 0, None)}


def test_deleted_passengers_come_back_and_reach_gold(spark, small):
    wh = inputs.warehouse_after_silver(spark, small)[0]
    clock = inputs.last_landing(spark, small)
    before = rows_of(wh.read("staging_passengers"))
    gone = F.col("nationality").isNotNull()
    warehouse.delete_passengers_where(
        wh, gone, "DELETE FROM staging.staging_passengers WHERE nationality IS NOT NULL", clock)
    layers.process_gold(wh, clock)
    assert wh.read("dim_passengers").where("nationality is not null").isEmpty()
    warehouse.restore_deleted_passengers(wh, clock)
    assert rows_of(wh.read("staging_passengers")) == before
    layers.process_gold(wh, clock)
    assert wh.read("dim_passengers").count() == sum(before.values())
    marks = wh.consumed_upto("gold")
    layers.process_gold(wh, clock)
    assert wh.consumed_upto("gold") == marks
    with pytest.raises(LookupError):
        warehouse.restore_deleted_passengers(wh, clock, "%no such statement%")


def test_a_consumer_reads_each_change_once(spark, small):
    offsets = inputs.new_warehouse(spark).root
    early = "2000-01-01 00:00:00"
    first = history.changes_since(spark, small, early, offsets=offsets)
    assert rows_of(first) == rows_of(history.changes_since(spark, small, early)) and first.count()
    assert history.changes_since(spark, small, early, offsets=offsets).count() == 0
