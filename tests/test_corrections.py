"""A withdrawn file leaves what a run over all other files gives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import corrections, inputs, layers
from skyledger.sources.stage import TableDelivery
from skyledger.sources.tables import Warehouse

from helpers import rows_of

KEYS = [("dim_passengers", "passenger_id", "passenger_key"), ("dim_airports", "airport_name", "airport_key")]
PUBLIC = {
    "raw_airline_data": ["file_name", "line_no", *schemas.FEED_FIELDS],
    "rejected_rows": ["file_name", "line_no", "raw_age"],
    "staging_passengers": schemas.PASSENGER_COLS, "staging_airports": schemas.AIRPORT_COLS,
    "staging_flight_bookings": schemas.BOOKING_COLS,
    "dim_passengers": ["passenger_id", "full_name", "nationality"],
    "dim_airports": ["airport_name", "country_name", "continent"],
    "agg_daily_booking_metrics": [*schemas.METRIC_KEYS, "total_bookings"]}


def contents(wh):
    """Every table without surrogate keys; the fact by its passengers and airports."""
    out = {t: rows_of(wh.read(t).select(*cols)) for t, cols in PUBLIC.items()}
    fact = wh.read("fact_bookings").join(wh.read("dim_passengers"), "passenger_key").join(
        wh.read("dim_airports"), "airport_key")
    return out | {"fact_bookings": rows_of(fact.select("passenger_id", "airport_name",
                                                       *schemas.METRIC_KEYS))}


@pytest.mark.parametrize("per_file", [False, True])
def test_a_withdrawn_file_never_landed(spark, odd, small, per_file):
    folder = small if per_file else odd
    clock, all_files = inputs.last_landing(spark, folder), inputs.delivery(spark, folder)
    wh = inputs.new_warehouse(spark)
    if per_file:
        layers.replay_per_file(wh, all_files)
    else:
        layers.daily_run(wh, all_files, clock)
    name, before = corrections.largest_file(spark, folder), contents(wh)
    keys = {t: dict(wh.read(t).select(n, k).collect()) for t, n, k in (
        ("dim_passengers", "passenger_id", "passenger_key"), ("dim_airports", "airport_name", "airport_key"))}

    def stop(table):
        raise OSError("stopped")

    with pytest.raises(OSError):
        corrections.withdraw_file(wh, name, clock, on_write=stop)
    assert contents(Warehouse(spark, wh.root)) == before

    assert corrections.withdraw_file(Warehouse(spark, wh.root), name, clock)
    other = F.col("file_name") != name
    rest = inputs.new_warehouse(spark)
    layers.daily_run(rest, TableDelivery(inputs.feed(spark, folder).where(other),
                                         inputs.listing(spark, folder).where(other)), clock)
    wh, expected = Warehouse(spark, wh.root), contents(rest)
    assert expected != before and contents(wh) == expected
    for t, n, k in (("dim_passengers", "passenger_id", "passenger_key"),
                    ("dim_airports", "airport_name", "airport_key")):
        assert dict(wh.read(t).select(n, k).collect()).items() <= keys[t].items()

    assert not corrections.withdraw_file(wh, name, clock)
    layers.daily_run(wh, all_files, clock)
    assert contents(wh) == expected
    with pytest.raises(LookupError):
        corrections.withdraw_file(wh, "no such file", clock)


def test_changed_files_replace_what_they_brought(spark, small):
    feed, listing = inputs.feed(spark, small), inputs.listing(spark, small)
    clock, later = inputs.last_landing(spark, small), inputs.last_landing(spark, small) + dt.timedelta(hours=1)
    names = [r.file_name for r in layers.load_plan_rows(TableDelivery(feed, listing))]
    # Made up for the test: wrong ids and airports in every second file, and the last lacks its lines.
    wrong = F.col("file_name").isin(names[1::2])
    faulty = feed.where(F.col("file_name") != names[-1]).withColumns({c: F.when(
        wrong, F.concat(F.lit("X"), c)).otherwise(F.col(c)) for c in ("passenger_id", "airport_name")})
    again = spark.createDataFrame([(n, later) for n in names], listing.schema)  # all, changed or not
    corrected = TableDelivery(feed, listing.union(again))
    wh, right = inputs.new_warehouse(spark), inputs.new_warehouse(spark)
    layers.daily_run(wh, TableDelivery(faulty, listing), clock)
    layers.daily_run(right, TableDelivery(feed, listing), clock)
    before, expected = contents(wh), contents(right)
    keys = {t: dict(wh.read(t).select(n, k).collect()) for t, n, k in KEYS}

    def stop(table):
        raise OSError("stopped")

    with pytest.raises(OSError):
        corrections.reload_changed_files(wh, corrected, later, on_write=stop)
    wh = Warehouse(spark, wh.root)
    assert contents(wh) == before != expected
    has_lines = {r.file_name for r in feed.select("file_name").distinct().collect()}
    assert set(corrections.reload_changed_files(wh, corrected, later)) == has_lines & {*names[1::2], names[-1]}
    wh = Warehouse(spark, wh.root)
    assert contents(wh) == expected
    for t, n, k in KEYS:
        now = dict(wh.read(t).select(n, k).collect())
        assert all(now[name] == key for name, key in keys[t].items() if name in now)
        assert len(set(now.values())) == len(now)
    booking_keys = [r.booking_key for r in wh.read("fact_bookings").collect()]
    assert len(set(booking_keys)) == len(booking_keys)
    assert corrections.reload_changed_files(wh, corrected, later) == []
    layers.daily_run(wh, corrected, later)
    assert contents(wh) == expected


def test_a_rebuild_keeps_keys_and_repeats_itself(spark, small):
    wh, clock = inputs.new_warehouse(spark), inputs.last_landing(spark, small)
    files = inputs.delivery(spark, small)
    names = [r.file_name for r in layers.load_plan_rows(files)]
    layers.daily_run(wh, files, clock, only_files=names[:2])
    before, people = contents(wh), rows_of(wh.read("dim_passengers"))

    def stop(table):
        raise OSError("stopped")

    with pytest.raises(OSError):
        corrections.rebuild_from_raw(wh, corrections.known_spellings, clock, on_write=stop)
    wh = Warehouse(spark, wh.root)
    assert contents(wh) == before
    corrections.rebuild_from_raw(wh, corrections.known_spellings, clock)
    after = contents(wh)
    assert after != before and rows_of(wh.read("dim_passengers")) == people
    assert sum(after["fact_bookings"].values()) == sum(before["fact_bookings"].values())
    corrections.rebuild_from_raw(wh, corrections.known_spellings, clock)
    assert contents(wh) == after
    layers.daily_run(wh, files, clock)  # a later file is loaded once, on top
    assert wh.read("fact_bookings").count() == wh.read("staging_flight_bookings").where(
        "airport_name is not null").count() > sum(before["fact_bookings"].values())
