"""Reports and merges checked against brute force over the collected small tables."""

import math
from collections import Counter, defaultdict

import pytest

from skyledger.plans import feed, reports
from skyledger.plans.inputs import accepted_in_load_order
from skyledger.functions import lenient_date
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def accepted(spark, small):
    rows = accepted_in_load_order(spark, small).withColumn(
        "_date", lenient_date(F.col("departure_date"))).collect()
    return sorted(rows, key=lambda r: (r.load_seq, r.line_no))


def facts(rows):
    return [r for r in rows if r.passenger_id is not None and r.airport_name is not None]


def test_approx_distinct_passengers_within_tolerance(spark, small, accepted):
    exact = defaultdict(set)
    for r in facts(accepted):
        exact[r._date].add(r.passenger_id)
    got = {r.departure_date: r.estimated_passengers for r in
           reports.approx_distinct_passengers_daily(spark, small).collect()}
    assert set(got) == set(exact)
    for d, ids in exact.items():
        n = len(ids)
        assert abs(got[d] - n) <= (0.05 * n if n >= 100 else 10), (d, got[d], n)


def test_approx_top_airports_within_tolerance(spark, small, accepted):
    c = Counter(r.airport_name for r in facts(accepted))
    ranked = sorted(c.values(), reverse=True)
    tenth = ranked[9] if len(ranked) >= 10 else 0
    eleventh = ranked[10] if len(ranked) >= 11 else 0
    got = {r.airport_name: r.estimated_bookings
           for r in reports.approx_top_airports(spark, small).collect()}
    assert len(got) <= 10
    for name, est in got.items():
        assert abs(est - c[name]) <= 0.01 * c[name]
        assert c[name] >= 0.99 * tenth
    for name, n in c.items():
        if n > 1.01 * eleventh:
            assert name in got


def test_approx_age_quantiles_within_rank_error(spark, small, accepted):
    ages = defaultdict(list)
    for r in accepted:
        if r.passenger_id is not None and r.age is not None:
            ages[r.airport_continent].append(r.age)
    got = {r.airport_continent: r for r in reports.approx_age_quantiles(spark, small).collect()}
    assert set(got) == set(ages)
    for cont, values in ages.items():
        values.sort()
        n = len(values)
        assert got[cont].ages == n
        for q, v in ((0.5, got[cont].median_age), (0.9, got[cont].p90_age)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            allowed = {values[i - 1] for i in range(max(1, target - slack),
                                                    min(n, target + slack) + 1)}
            assert v in allowed, (cont, q, v)


def test_top_k_keeps_ties(spark, small, accepted):
    c = Counter(r.passenger_id for r in accepted if r.passenger_id is not None)
    got = {r.passenger_id: (r.bookings, r.booking_rank)
           for r in reports.frequent_passengers_top_k(spark, small, k=3).collect()}
    expected = {}
    for p, n in c.items():
        rank = 1 + sum(1 for m in c.values() if m > n)
        if rank <= 3:
            expected[p] = (n, rank)
    assert got == expected


def literal_brute_force(rows, key, attrs):
    """Merge each file as it comes, source not deduplicated: unmatched source rows are
    all inserted; matched target rows take the file's last row for the key."""
    table = []
    files = defaultdict(list)
    for r in rows:
        files[r["load_seq"]].append(r)
    for seq in sorted(files):
        src = files[seq]
        present = {t[key] for t in table if t[key] is not None}
        last = {}
        for r in src:
            if r[key] is not None:
                last[r[key]] = r
        for t in table:
            if t[key] is not None and t[key] in last:
                t.update({a: last[t[key]][a] for a in attrs})
        table += [{key: r[key], **{a: r[a] for a in attrs}} for r in src
                  if r[key] is None or r[key] not in present]
    return Counter(tuple(t[c] for c in [key] + attrs) for t in table)


def test_silver_passengers_literal(spark, small, accepted):
    attrs = ["first_name", "last_name", "gender", "age", "nationality"]
    rows = [r.asDict() for r in accepted if r.passenger_id is not None]
    got = Counter(tuple(r) for r in feed.silver_passengers_literal(spark, small).collect())
    assert got == literal_brute_force(rows, "passenger_id", attrs)


def test_silver_airports_literal(spark, small, accepted):
    rows = [{"load_seq": r.load_seq, "airport_name": r.airport_name,
             "country_code": r.airport_country_code, "country_name": r.country_name,
             "continent": r.airport_continent} for r in accepted]
    got = Counter(tuple(r) for r in feed.silver_airports_literal(spark, small).collect())
    assert got == literal_brute_force(rows, "airport_name",
                                      ["country_code", "country_name", "continent"])


def test_hub_shares_sum_to_one(spark, small):
    total = sum(r.share for r in reports.hub_airport_skew(spark, small).collect())
    assert abs(total - 1.0) < 1e-9
