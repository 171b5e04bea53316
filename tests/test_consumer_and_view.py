"""The change consumer's offset, and a secured view that follows its tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import access, consumer, inputs, layers
from skyledger.sources.tables import Warehouse

from helpers import rows_of


def test_a_stop_before_the_commit_changes_nothing(spark, odd):
    log = inputs.table(spark, odd, "passenger_log")
    times = [r[0] for r in log.select("committed_at").distinct().orderBy("committed_at").collect()]
    wh, whole = inputs.new_warehouse(spark), inputs.new_warehouse(spark)
    consumer.consume(wh, log, times[1])
    before = rows_of(wh.read("dim_passengers"))

    def stop(table):
        raise OSError("stopped")

    with pytest.raises(OSError):
        consumer.consume(wh, log, times[3], on_write=stop)
    wh = Warehouse(spark, wh.root)
    assert rows_of(wh.read("dim_passengers")) == before and consumer.read_upto(wh) == times[1]
    consumer.consume(whole, log, times[1])
    assert consumer.consume(wh, log, times[3]) == consumer.consume(whole, log, times[3])
    assert rows_of(wh.read("dim_passengers")) == rows_of(whole.read("dim_passengers"))
    assert consumer.consume(wh, log, times[3]) is None
    assert consumer.consume(wh, log).upto == times[-1]


def test_one_view_shows_later_loads_and_grants(spark, small):
    files, clock = inputs.delivery(spark, small), inputs.last_landing(spark, small)
    wh = inputs.new_warehouse(spark)
    names = [r.file_name for r in layers.load_plan_rows(files)]
    layers.daily_run(wh, files, clock, only_files=names[:2])
    grants = lambda *rows: spark.createDataFrame(rows, "role_name string, continent_access string")
    access.set_grants(wh, grants(("A", "EU"), ("A", "EU"), ("B", None)), clock)
    view = access.register_secure_view(wh)

    def check(role, *continents):
        rows = access.with_continent(wh.read("fact_bookings"), wh.read("dim_airports"))
        if role != "ACCOUNTADMIN":
            rows = rows.where(F.col("continent").isin(list(continents)))
        expected = rows_of(rows)
        assert rows_of(access.read_as(spark, view, role)) == expected
        return sum(expected.values())

    first = check("ACCOUNTADMIN"), check("A", "EU")
    assert check("B", "none") == 0
    layers.daily_run(wh, files, clock + dt.timedelta(days=1))
    assert check("ACCOUNTADMIN") > first[0] and check("A", "EU") > first[1]
    access.set_grants(wh, grants(("B", "AF")), clock)
    assert check("A", "none") == 0 and check("B", "AF") > 0
    # What a run has written but not committed is not shown.
    wh.write("fact_bookings", wh.next_batch_id(), wh.read("fact_bookings"))
    check("ACCOUNTADMIN")
