"""The layer jobs on the smallest tables: failures, reruns, replays, history, access."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.plans import inputs, layers, warehouse, access
from skyledger.sources.tables import TableDroppedError, Warehouse

from helpers import rows_of

WRITES = ["raw_airline_data", "rejected_rows", "loaded_files", "staging_passengers",
          "staging_airports", "staging_flight_bookings", "audit_log", "dim_passengers",
          "dim_airports", "fact_bookings", "agg_daily_booking_metrics", "audit_log"]


def contents(wh):
    return {t: rows_of(wh.read(t)) for t in layers.TABLE_ORDER}


@pytest.fixture(scope="module")
def clean(spark, small):
    wh = inputs.warehouse_after_daily_run(spark, small)
    return wh, contents(wh)


@pytest.mark.parametrize("stop_at", range(len(WRITES)))
def test_rerun_after_a_failure_at_any_write(spark, small, clean, stop_at):
    _, expected = clean
    wh = inputs.new_warehouse(spark)
    dlv, clock = inputs.delivery(spark, small), inputs.last_landing(spark, small)
    seen = []

    class Stop(RuntimeError):
        pass

    def hook(table):
        seen.append(table)
        if len(seen) == stop_at + 1:
            raise Stop(table)

    with pytest.raises(Stop):
        layers.daily_run(wh, dlv, clock, on_write=hook, run_id="r1")
    stopped = Warehouse(spark, wh.root)
    # The failed run left nothing visible, not even an audit row.
    assert not stopped.commits() and not wh.commits()
    layers.daily_run(stopped, dlv, clock, run_id="r1")
    after = contents(Warehouse(spark, wh.root))
    assert after == expected


def test_second_run_without_new_files(spark, small, clean):
    wh = inputs.warehouse_after_daily_run(spark, small)
    layers.daily_run(wh, inputs.delivery(spark, small), inputs.last_landing(spark, small))
    sizes = {r.table_name: r.row_count for r in layers.table_sizes(wh).collect()}
    _, expected = clean
    for t in layers.TABLE_ORDER:
        extra = 4 if t == "audit_log" else 0
        assert sizes[t] == sum(expected[t].values()) + extra, t
    audit = wh.read("audit_log").orderBy("log_id").collect()
    assert [r.rows_affected for r in audit[-4:]] == [0, 0, 0, 0]


@pytest.fixture(scope="module")
def replayed(spark, small):
    return inputs.warehouse_after_replay(spark, small)


def test_replay_keys_are_stable_and_grow(spark, small, replayed):
    wh, plan = replayed
    keys = {}
    for row in plan:  # keys as they stood after each run never change later
        now = {r.passenger_id: r.passenger_key for r in
               wh.read("dim_passengers", upto_time=row.first_landed_at).collect()}
        assert all(now[p] == k for p, k in keys.items())
        assert all(k > max(keys.values(), default=0) for p, k in now.items() if p not in keys)
        keys = now
    assert len(set(keys.values())) == len(keys)


def test_key_marks_in_the_log_match_the_tables(spark, replayed):
    wh, _ = replayed
    wh = Warehouse(spark, wh.root)
    for table, key in [("dim_passengers", "passenger_key"), ("dim_airports", "airport_key"),
                       ("fact_bookings", "booking_key")]:
        marks = [r.key_high for r in wh.commits(table)]
        assert marks and all(m is not None for m in marks)
        scanned = wh.history(table).agg(F.max(key)).first()[0] or 0
        assert wh.issued_key(table, key) == scanned


def test_replay_metrics_equal_one_run(spark, small, replayed, clean):
    wh, _ = replayed
    _, expected = clean
    cols = ["departure_date", "flight_status", "ticket_type", "total_bookings"]
    got = rows_of(wh.read("agg_daily_booking_metrics").select(*cols))
    assert got == Counter({k[:4]: v for k, v in expected["agg_daily_booking_metrics"].items()})


def test_metrics_after_replay_equal_a_recount_of_the_fact(spark, replayed):
    wh, _ = replayed
    keys = ["departure_date", "flight_status", "ticket_type"]
    recount = wh.read("fact_bookings").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    metrics = wh.read("agg_daily_booking_metrics")
    assert rows_of(metrics.select(*keys, "total_bookings")) == rows_of(recount)
    assert metrics.select("last_updated").distinct().count() == 1


def test_compaction_changes_no_read(spark, small, replayed):
    plain, plan = replayed
    wh = inputs.new_warehouse(spark)
    layers.replay_per_file(wh, inputs.delivery(spark, small), compact_every=1)
    wh = Warehouse(spark, wh.root)
    assert wh.compactions("dim_passengers") and wh.compactions("staging_passengers")
    assert contents(wh) == contents(plain)
    for row in plan:
        for t in ("staging_passengers", "dim_passengers", "dim_airports"):
            assert (rows_of(wh.read(t, upto_time=row.first_landed_at))
                    == rows_of(plain.read(t, upto_time=row.first_landed_at)))
    cols = [c for c in wh.history("staging_passengers").columns if c != "batch_id"]
    assert (rows_of(wh.history("staging_passengers").select(*cols))
            == rows_of(plain.history("staging_passengers").select(*cols)))


def test_fact_keys_resolve(spark, clean):
    wh, _ = clean
    fact = wh.read("fact_bookings")
    assert fact.select("booking_key").distinct().count() == fact.count()
    assert fact.join(wh.read("dim_passengers"), "passenger_key", "left_anti").count() == 0
    assert fact.join(wh.read("dim_airports"), "airport_key", "left_anti").count() == 0


def test_undrop_keeps_keys(spark, small):
    wh = inputs.warehouse_after_daily_run(spark, small)
    before = rows_of(wh.read("dim_airports"))
    clock = inputs.last_landing(spark, small)
    wh.drop("dim_airports", clock)
    with pytest.raises(TableDroppedError):
        wh.read("dim_airports")
    wh.undrop("dim_airports", clock)
    assert rows_of(wh.read("dim_airports")) == before


def test_clone_is_independent(spark, small, replayed):
    wh, plan = replayed
    ts = plan[0].first_landed_at
    dest = f"{wh.root}/test_clone"
    warehouse.clone_table(wh, "fact_bookings", ts, dest)
    copy = rows_of(spark.read.parquet(dest))
    assert copy == rows_of(wh.read("fact_bookings", upto_time=ts))
    layers.daily_run(wh, inputs.delivery(spark, small), plan[-1].first_landed_at)
    assert rows_of(spark.read.parquet(dest)) == copy
    with pytest.raises(ValueError):
        warehouse.clone_table(wh, "fact_bookings", ts.replace(year=ts.year - 5), dest + "2")


def test_secure_view_roles(spark, small):
    all_rows = access.secure_bookings_view(spark, small, "ACCOUNTADMIN").count()
    assert all_rows == access.bookings_with_continent(spark, small).count()
    assert access.secure_bookings_view(spark, small, "GUEST").count() == 0
    eu = access.secure_bookings_view(spark, small, "EU_ANALYST")
    assert eu.where(F.col("continent") != "EU").count() == 0


def test_as_of_before_first_commit_fails(spark, small):
    with pytest.raises(ValueError):
        from skyledger.plans import history
        history.as_of_timestamp(spark, small, "2000-01-01 00:00:00")


def test_find_statement_without_match(spark, small):
    from skyledger.plans import history
    assert history.find_statement(spark, small, "%no statement looks like this%").count() == 0
