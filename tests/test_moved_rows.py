"""Steps over all delivered lines move only what they need of them."""

import datetime as dt

from skyledger import schemas
from skyledger.plans import feed, inputs, layers
from skyledger.sources.stage import TableDelivery
from skyledger.sources.tables import Warehouse

DAY = dt.datetime(2024, 3, 1, 6)


def plan_of(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_a_load_leaves_the_lines_where_they_are(spark, monkeypatch, capsys):
    plans, write = {}, Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda wh, table, batch, rows: (
        plans.setdefault(table, plan_of(rows, capsys)), write(wh, table, batch, rows)))
    line = ("f1.csv", 1, *["7"] * len(schemas.FEED_FIELDS))  # made up for the test
    files = TableDelivery(spark.createDataFrame([line], schemas.DELIVERED_LINE),
                          spark.createDataFrame([("f1.csv", DAY)], schemas.STAGE_LISTING))
    layers.load_bronze(inputs.new_warehouse(spark), files, DAY)
    assert "BroadcastHashJoin" in plans["raw_airline_data"]
    assert "hashpartitioning" not in plans["raw_airline_data"]


def test_facts_are_numbered_without_their_texts(spark):
    found = spark.sql("""SELECT 7L passenger_key, 8L airport_key, DATE'2024-01-02' departure_date, 'On Time' flight_status,
        'First' ticket_type, 2L _file_seq, explode(array(5L, 4L)) line_no, 'p' passenger_id, 'a' airport_name""")
    facts = layers.new_facts(found, ["_file_seq", "line_no"], 10)
    assert {(r.line_no, r.booking_key) for r in facts.collect()} == {(4, 11), (5, 12)}
    assert not {"passenger_id", "airport_name"} & set(facts.columns)


def test_repeated_lines_are_found_without_moving_their_texts(spark, tmp_path, capsys):
    """Made-up lines: NULL, empty text and the same text in the next field are all different."""
    line = lambda n, *first: (f"f{n % 2}.csv", n, *first, *["x"] * (len(schemas.FEED_FIELDS) - 2))
    rows = [line(1, "a", None), line(2, None, "a"), line(3, "a", ""), line(4, "a", None), line(5, 'a","', "b"),
            line(6, "a", '","b'), line(7, "a", None)]
    spark.createDataFrame(rows, schemas.DELIVERED_LINE).write.parquet(f"{tmp_path}/booking_feed.parquet")
    spark.createDataFrame([("f0.csv", DAY), ("f1.csv", DAY)], schemas.STAGE_LISTING).write.parquet(
        f"{tmp_path}/stage_files.parquet")
    found = feed.duplicate_feed_rows(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("f0.csv", 4, 3, 2)]
    moved = [x for x in plan_of(found, capsys).splitlines() if "HashAggregate" in x or "SortAggregate" in x]
    assert moved and not any("pilot_name" in x for x in moved)


def test_a_first_load_is_read_without_moving_rows(spark, capsys):
    """Made-up airports: the first batch is the table, later ones are netted with it."""
    wh, row = inputs.new_warehouse(spark), "'{}' airport_name, 'C' country_code, 'C' country_name, 'EU' continent"
    changes = lambda *rows: spark.sql(" UNION ALL ".join(
        f"SELECT {row.format(name)}, '{action}' change_action, false change_is_update" for name, action in rows))
    names = lambda: sorted(r.airport_name for r in wh.read("staging_airports").collect())
    wh.write("staging_airports", 1, changes(("One", "INSERT"), ("Two", "INSERT"), ("Two", "INSERT")))
    wh.commit(1, "silver", ["staging_airports"], DAY, "")
    assert "hashpartitioning" not in plan_of(wh.read("staging_airports"), capsys)
    assert "hashpartitioning" not in plan_of(layers.pending_images(wh, "staging_airports"), capsys)
    assert names() == ["One", "Two", "Two"]
    wh.write("staging_airports", 2, changes(("Two", "DELETE"), ("Six", "INSERT")))
    wh.commit(2, "silver", ["staging_airports"], DAY, "")
    assert names() == ["One", "Six", "Two"]
