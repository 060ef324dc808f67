import math
import random

import pytest
from pyspark.sql import functions as F

from larder.functions.geo import haversine_m, whole_miles
from larder.operators.nearest import knn_candidates, within_radius
from larder.plans import places
from support import assert_same_rows

JOBS = [
    ("distinct_cities", places.run_distinct_cities),
    ("ambiguous_places", places.run_ambiguous_places),
    ("lookup_address_points", places.run_lookup_address_points),
    ("standardized_addresses", places.run_standardized_addresses),
    ("unlocatable_addresses", places.run_unlocatable_addresses),
    ("customers_per_place", places.run_customers_per_place),
    ("watched_place_addresses", places.run_watched_place_addresses),
    ("customer_anchor_distances", places.run_customer_anchor_distances),
    ("active_answer_counts", places.run_active_answer_counts),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_plain_sql(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, places.sql(name))


def test_nearest_supplier_sorted_by_name(spark, sf01):
    rows = places.run_nearest_supplier(spark, sf01).collect()
    keys = [(r.last_name is None, r.last_name or "", r.first_name is None, r.first_name or "") for r in rows]
    assert keys == sorted(keys)


def test_distance_values(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111_195.080, abs=1e-3)
    assert got[1] == 0.0
    assert got[2] == pytest.approx(20_015_114.442, abs=1e-3)
    assert got[3] is None


def test_whole_miles_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.4 * 1609,), (2.5 * 1609,), (2.7 * 1609,)], "m double")
    assert [r[0] for r in df.select(whole_miles("m")).collect()] == [2, 3, 3]


def _random_points(rng, n, clustered):
    pts = []
    for _ in range(n):
        if clustered and rng.random() < 0.7:
            pts.append((41.88 + rng.uniform(-0.3, 0.3), -87.63 + rng.uniform(-0.3, 0.3)))
        else:
            pts.append((math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)))
    return pts


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("clustered", [False, True])
def test_cell_search_finds_true_neighbours(spark, k, clustered):
    rng = random.Random(7 + k + clustered)
    qs = _random_points(rng, 150, clustered)
    ts = [(i % 40, lat, lon) for i, (lat, lon) in enumerate(_random_points(rng, 80, clustered))]
    # antipodal and identical points are the awkward cases for a grid
    qs += [(-ts[0][1], ts[0][2] - 180 if ts[0][2] > 0 else ts[0][2] + 180), (ts[1][1], ts[1][2])]
    q = spark.createDataFrame(list(set(qs)), "q_lat double, q_lon double")
    t = spark.createDataFrame(ts, "g long, t_lat double, t_lon double")
    cands = knn_candidates(q, t, "g", k=k)
    found = {}
    for r in cands.groupBy("q_lat", "q_lon", "g").agg(F.min("distance_m").alias("d")).collect():
        found.setdefault((r.q_lat, r.q_lon), {})[r.g] = r.d
    brute = t.crossJoin(q).select(
        "q_lat", "q_lon", "g", haversine_m("q_lat", "q_lon", "t_lat", "t_lon").alias("d")
    ).groupBy("q_lat", "q_lon", "g").agg(F.min("d").alias("d"))
    truth = {}
    for r in brute.collect():
        truth.setdefault((r.q_lat, r.q_lon), {})[r.g] = r.d
    for key, dists in truth.items():
        best = sorted(dists.items(), key=lambda kv: (round(kv[1] / 1609, 2), kv[0]))[:k]
        for g, d in best:
            assert found[key].get(g) == pytest.approx(d), (key, g)


def test_radius_search_matches_brute_force(spark):
    rng = random.Random(3)
    qs = [(i, lat, lon) for i, (lat, lon) in enumerate(_random_points(rng, 120, True))]
    ts = [(i, lat, lon) for i, (lat, lon) in enumerate(_random_points(rng, 60, True))]
    q = spark.createDataFrame(qs, "qi long, q_lat double, q_lon double")
    t = spark.createDataFrame(ts, "ti long, t_lat double, t_lon double")
    got = {(r.qi, r.ti) for r in within_radius(q, t, 20.0).collect()}
    want = {
        (r.qi, r.ti)
        for r in t.crossJoin(q)
        .where(haversine_m("q_lat", "q_lon", "t_lat", "t_lon") / 1609 <= 20.0)
        .collect()
    }
    assert got == want


def test_approx_nearest_supplier_is_within_tolerance(spark, sf01):
    got = {r.customer_id: r for r in places.run_approx_nearest_supplier(spark, sf01).collect()}
    truth = {r.customer_id: r.distance_in_miles for r in places.run_k_nearest_suppliers(spark, sf01).collect() if r.rank == 1}
    assert set(got) == set(truth)
    for cid, row in got.items():
        assert row.distance_in_miles <= 1.01 * truth[cid] + 0.5 + 0.01


def test_approx_customers_per_place_close(spark, sf01):
    exact = {(r.city_name, r.state_abbr): r.customers for r in places.run_customers_per_place(spark, sf01).collect()}
    approx = {(r.city_name, r.state_abbr): r.approx_customers for r in places.run_approx_customers_per_place(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n)


def test_missing_anchor_empties_report(spark, sf001):
    from larder.sources import load

    cities = load(spark, sf001, "us_cities").where(F.col("city_name") != "GARY")
    addresses = load(spark, sf001, "customer_address")
    assert places.customer_anchor_distances(addresses, cities).count() == 0
