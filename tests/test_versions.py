"""Versions and point-in-time lookups of a passenger with very many rows. All rows are made up."""

import datetime as dt
import os
import random

import pytest

from skyledger.operators import carry
from skyledger.plans import versions

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture
def many_ranges(spark):
    """Small ranges, so that a passenger with many rows lies in several."""
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in keep.items():
        spark.conf.set(k, v)


def stated(seed):
    rng = random.Random(seed)
    rows = [("hot", DAY + dt.timedelta(days=rng.randrange(4000)), rng.choice(["A", "B", None]),
             rng.choice(["X", None])) for _ in range(3000)]
    return rows + [(f"p{i % 40}", DAY + dt.timedelta(days=rng.randrange(9)), rng.choice("AB"), "X")
                   for i in range(200)]


def merged(rows):
    """Versions by a plain loop: passenger -> [(valid_from, name, nationality)]."""
    low = lambda v: (v is not None, v or "")
    out = {}
    for p, at in sorted({r[:2] for r in rows}):
        state = max((r[2:] for r in rows if r[:2] == (p, at)), key=lambda s: tuple(map(low, s)))
        if not out.setdefault(p, []) or out[p][-1][1:] != state:
            out[p].append((at, *state))
    return out


def test_versions_and_lookups_of_a_hot_passenger(spark, many_ranges):
    rows = stated(1)
    df = spark.createDataFrame(rows, "passenger_id string, valid_from timestamp_ntz, "
                                     "full_name string, nationality string")
    assert carry.in_order(df.where("passenger_id = 'hot'"), ["passenger_id"],
                          ["valid_from"]).select("_range").distinct().count() > 5
    found = versions.merged_versions(df, "passenger_id", versions.VERSION)
    expected = merged(rows)
    flat = [(p, name, nation, at, held[i + 1][0] if i + 1 < len(held) else None, i + 1 == len(held))
            for p, held in expected.items() for i, (at, name, nation) in enumerate(held)]
    key = lambda r: (r[0], r[3])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(flat, key=key)

    rng = random.Random(2)
    booked = [(i, rng.choice(["hot", "hot", "p1", "p2", "unknown"]),
               rng.choice([None, DAY + dt.timedelta(days=rng.randrange(-5, 4100))])) for i in range(2000)]
    asked = spark.createDataFrame(booked, "n long, passenger_id string, at timestamp_ntz")
    got = versions.as_of(asked, "at", found, "passenger_id", versions.VERSION, ["n"]).collect()
    for r in got:
        valid = [v for v in expected.get(r.passenger_id, []) if r.at is not None and v[0] <= r.at]
        assert (r.valid_from, r.full_name, r.nationality) == (valid[-1] if valid else (None,) * 3)
    assert sorted(r.n for r in got) == list(range(2000))
