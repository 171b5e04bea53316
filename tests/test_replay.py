"""Runs of many files worked through together leave what runs one after another leave."""

import datetime as dt
import random

import pytest

from skyledger import schemas
from skyledger.plans import feed, inputs, layers, replay
from skyledger.sources.stage import TableDelivery
from skyledger.sources.tables import TABLES, Warehouse

from helpers import rows_of

DAY = dt.datetime(2024, 3, 1, 6)


def delivery(spark, files: int) -> TableDelivery:
    """Made-up lines: passengers and airports that come again, changed or not, with NULLs, rejected
    ages and a file without lines."""
    rng, lines = random.Random(5), []
    for f in range(files):
        for n in range(1, 12 if f != 1 else 1):
            line = dict.fromkeys(schemas.FEED_FIELDS) | {
                "passenger_id": rng.choice(["p1", "p2", "p3", f"p{f}x", None]), "first_name": rng.choice("AB"),
                "last_name": rng.choice(["Z", None]), "age": rng.choice(["30", "31", "", "x"]),
                "nationality": rng.choice("MN"), "airport_name": rng.choice(["One", "Two", f"New {f}", None]),
                "country_name": "C", "airport_continent": rng.choice(["EU", "AS"]),
                "departure_date": rng.choice(["1/2/2024", "2024-01-03", "never"]),
                "flight_status": rng.choice(["On Time", None]), "ticket_type": "First"}
            lines.append((f"f{f}.csv", n, *line.values()))
    listing = [(f"f{f}.csv", DAY + dt.timedelta(days=f)) for f in range(files)]
    return TableDelivery(spark.createDataFrame(lines, schemas.DELIVERED_LINE),
                         spark.createDataFrame(listing, schemas.STAGE_LISTING))


@pytest.mark.parametrize("null_keys", ["match", "insert"])
def test_runs_together_equal_runs_one_by_one(spark, null_keys):
    files, together, single = delivery(spark, 3), inputs.new_warehouse(spark), inputs.new_warehouse(spark)
    plan = layers.replay_per_file(together, files, metrics_null_keys=null_keys)
    for row in plan:
        layers.daily_run(single, files, row.first_landed_at, metrics_null_keys=null_keys)
    together = Warehouse(spark, together.root)
    for table in TABLES:
        if null_keys == "match":
            assert rows_of(together.history(table)) == rows_of(single.history(table)), table
        assert rows_of(together.read(table)) == rows_of(single.read(table)), table
    assert together.consumed_upto("gold") == single.consumed_upto("gold")
    later = plan[-1].first_landed_at + dt.timedelta(days=1)
    assert [r.counts for r in layers.daily_run(together, files, later)] == [
        r.counts for r in layers.daily_run(single, files, later)]


def test_jobs_do_not_grow_with_the_files(spark):
    context = spark.sparkContext

    def jobs(files: int) -> int:
        context.setJobGroup(f"replay of {files}", "")
        layers.replay_per_file(inputs.new_warehouse(spark), delivery(spark, files))
        return len(context.statusTracker().getJobIdsForGroup(f"replay of {files}"))

    try:
        assert 0 < jobs(9) < 1.5 * jobs(3)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_a_table_of_many_runs_has_one_folder(spark):
    wh = inputs.new_warehouse(spark)
    plan = layers.replay_per_file(wh, delivery(spark, 5), compact_every=None)
    for table in TABLES:
        folders = {f.rsplit("/", 1)[0] for f in wh.history(table).inputFiles()}
        assert len(folders) == (table != "user_continents"), table
    # Each run's rows are still told apart, also by a new reader.
    loaded = Warehouse(spark, wh.root).read("loaded_files", upto_time=plan[2].first_landed_at)
    assert {r.file_name for r in loaded.collect()} == {r.file_name for r in plan[:3]}


def test_a_count_that_later_runs_repeat_is_stored_once(spark):
    wh = inputs.new_warehouse(spark)
    plan = layers.replay_per_file(wh, delivery(spark, 6), compact_every=None)
    table, last = "agg_daily_booking_metrics", max(wh.committed_batches("agg_daily_booking_metrics"))
    stored = spark.read.parquet(wh.partition_path(table, last)).count()
    assert stored == wh.history("fact_bookings").select("batch_id", *schemas.METRIC_KEYS).distinct().count()
    assert stored < wh.history(table).count()
    # Each run still has its own whole table, stamped by it.
    third = Warehouse(spark, wh.root).read(table, upto_time=plan[2].first_landed_at)
    facts = wh.read("fact_bookings", upto_time=plan[2].first_landed_at)
    assert rows_of(third.select(*schemas.METRIC_KEYS, "total_bookings")) == rows_of(
        facts.groupBy(*schemas.METRIC_KEYS).count())
    assert {r.last_updated for r in third.collect()} == {plan[2].first_landed_at}


def test_runs_and_their_compactions_are_recorded_in_two_steps(spark):
    wh = inputs.new_warehouse(spark)
    layers.replay_per_file(wh, delivery(spark, 2), compact_every=1)
    assert len(wh.compactions("dim_passengers")) == len(wh.compactions("staging_airports")) == 1
    assert len(wh.run_log().inputFiles()) == 2


def test_versions_of_a_passenger_are_compared_where_their_lines_arrive(spark, capsys):
    lines = delivery(spark, 3)._lines.selectExpr("*", "1L AS _file_seq", "length(file_name) AS batch_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        replay.outcomes(layers.silver_sources(lines, "batch_id")[0], "passenger_id", ["age"]).explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


@pytest.fixture
def landed(spark, tmp_path) -> str:
    """A folder with the tables of six made-up files."""
    files = delivery(spark, 6)
    files.lines([f"f{f}.csv" for f in range(6)]).write.parquet(f"{tmp_path}/booking_feed.parquet")
    files.listing().write.parquet(f"{tmp_path}/stage_files.parquet")
    return str(tmp_path)
