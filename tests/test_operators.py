"""Operators on small tables built here: change logs, keys, latest rows, upserts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import changes as ch
from skyledger.operators.dedup import latest_per_key
from skyledger.operators.keys import assign_keys
from skyledger.operators.merge import classify, upsert_changes
from skyledger.operators.access import visible_to
from skyledger.plans.inputs import new_warehouse
from skyledger.schemas import ROLE_GRANTS
from skyledger.sources.scratch import small_table

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]
LOG = [  # (id, name, action, time): made-up change rows
    ("a", "Ann", "INSERT", T[0]), ("b", "Bob", "INSERT", T[0]), ("b", "Bob", "INSERT", T[0]),
    ("a", "Ann", "DELETE", T[1]), ("a", "Anne", "INSERT", T[1]), ("c", None, "INSERT", T[2]),
    ("b", "Bob", "DELETE", T[3]), ("b", "Bob", "INSERT", T[3]), ("c", None, "DELETE", T[4]),
    ("a", "Ann", "INSERT", T[5]), ("c", None, "INSERT", T[6]),
]
COLS = ["pid", "name"]


def log(spark):
    return spark.createDataFrame(LOG, "pid string, name string, change_action string, t timestamp_ntz")


def brute_state(ts):
    net = Counter()
    for pid, name, action, t in LOG:
        if t <= ts:
            net[(pid, name)] += 1 if action == "INSERT" else -1
    return {k: v for k, v in net.items() if v > 0}


def state(df):
    return {(r.pid, r.name): r.copies for r in df.collect()}


def test_state_as_of_matches_brute_force(spark):
    for ts in T:
        assert state(ch.state_as_of(log(spark), COLS, "t", ts)) == brute_state(ts)


def test_weights_of_a_prefix_plus_later_changes_give_the_whole_state(spark):
    df = log(spark)
    # Made-up rows: a delete ahead of its insert leaves a negative weight in the prefix.
    odd = spark.createDataFrame([("d", "Dee", "DELETE", T[0]), ("d", "Dee", "INSERT", T[4])],
                                df.schema)
    whole = df.unionByName(odd)
    expected = Counter({(r.pid, r.name): r.copies
                        for r in ch.state_as_of(whole, COLS, "t").collect()})
    for cut in T:
        weights = ch.net_weights(whole.where(F.col("t") <= cut), COLS)
        state = ch.state_from_weights(weights, whole.where(F.col("t") > cut), COLS)
        assert Counter({(r.pid, r.name): r.copies for r in state.collect()}) == expected


def test_change_feed_applied_to_t1_gives_t2(spark):
    lg = log(spark)
    for t1, t2 in [(T[0], T[6]), (T[1], T[4]), (T[2], T[3])]:
        feed = ch.change_feed(lg, COLS, "t", t1, t2)
        applied = ch.apply_changes(ch.state_as_of(lg, COLS, "t", t1), feed, COLS)
        assert state(applied) == brute_state(t2)


def test_net_changes_cancel_within_window(spark):
    got = {(r.pid, r.name): (r.change_action, r.change_count)
           for r in ch.net_changes(log(spark), COLS, "t", T[0], T[6]).collect()}
    # Ann: deleted, then inserted again; Bob: deleted and re-inserted; both cancel.
    assert got == {("a", "Anne"): ("INSERT", 1), ("c", None): ("INSERT", 1)}


def test_version_timeline_law(spark):
    timeline = ch.version_timeline(log(spark), COLS, "t").collect()
    for ts in T:
        present = {(r.pid, r.name) for r in timeline
                   if r.valid_from <= ts and (r.valid_to is None or r.valid_to > ts)}
        assert present == set(brute_state(ts))
    # A delete and re-insert in one commit keeps Bob's interval unbroken.
    bob = [r for r in timeline if r.pid == "b"]
    assert len(bob) == 1 and bob[0].valid_from == T[0] and bob[0].valid_to is None


def test_assign_keys_is_dense_and_ordered_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000)
                                     .alias("k")).repartition(13)
    keyed = assign_keys(df, "key", ["k"], 100).collect()
    by_name = sorted(keyed, key=lambda r: r.k)
    assert [r.key for r in by_name] == list(range(101, 5101))


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_assign_keys_keeps_every_row_of_a_large_table(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        n = 400_000
        wide = [F.sha2(F.concat_ws("-", "id", F.lit(i)), 512).alias(f"w{i}") for i in range(3)]
        df = spark.range(n).select(F.xxhash64("id").alias("k"), (F.col("id") % 97).alias("g"), *wide)
        got = assign_keys(df, "key", ["g", "k"], 10).agg(
            F.count("*"), F.countDistinct("key"), F.min("key"), F.max("key"), F.countDistinct("k"))
        assert tuple(got.first()) == (n, n, 11, n + 10, n)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_latest_per_key_with_a_hot_key_and_nulls(spark):
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [("hot", 3000, None), ("cold", 1, "x")]
    df = spark.createDataFrame(rows, "k string, seq long, v string").repartition(8)
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["seq"], ["v"]).collect()}
    assert got == {"hot": None, "cold": "x"}


def test_upsert_changes_classify(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "k string, v string")
    source = spark.createDataFrame([("a", "1"), ("b", "3"), ("c", None), ("d", "4"), (None, "5")],
                                   "k string, v string")
    classified = classify(target, source, ["k"], ["v"])
    outcomes = {r.k: r._outcome for r in classified.collect()}
    assert outcomes == {"a": "unchanged", "b": "changed", "c": "unchanged", "d": "inserted",
                        None: "inserted"}
    changes = Counter((r.k, r.v, r.change_action, r.change_is_update)
                      for r in upsert_changes(classified, ["k", "v"]).collect())
    assert changes == Counter({("b", "3", "INSERT", True): 1, ("b", "2", "DELETE", True): 1,
                               ("d", "4", "INSERT", False): 1, (None, "5", "INSERT", False): 1})


def test_visible_to(spark):
    rows = spark.createDataFrame([(1, "EU"), (2, "AS"), (3, None), (4, "eu"), (5, "EU ")],
                                 "id int, continent string")
    grants = spark.createDataFrame(
        [("EU_ANALYST", "EU"), ("EU_ANALYST", "EU"), ("EU_ANALYST", None), ("eu_analyst", "AS")],
        "role_name string, continent_access string")
    ids = lambda role: sorted(r.id for r in visible_to(rows, "continent", grants, role).collect())
    assert ids("EU_ANALYST") == [1]
    assert ids("eu_analyst") == [2]
    assert ids("GUEST") == []
    assert ids("ACCOUNTADMIN") == [1, 2, 3, 4, 5]


def test_a_small_table_needs_no_task_and_keeps_its_times(spark):
    rows = [(1, None, dt.datetime(2024, 3, 10, 2, 30)), (None, "b", None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where that hour was skipped
    try:
        table = small_table(spark, rows, "n bigint, s string, t timestamp_ntz")
        assert table.isLocal() and [tuple(r) for r in table.collect()] == rows
        assert small_table(spark, [], table.schema).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tables_are_stored_with_the_smaller_codec(spark):
    wh = new_warehouse(spark)
    wh.write("user_continents", 1, small_table(spark, [("made-up role", "EU")], ROLE_GRANTS))
    files = spark.read.parquet(wh.partition_path("user_continents", 1)).inputFiles()
    assert files and all(".zstd." in f for f in files)
