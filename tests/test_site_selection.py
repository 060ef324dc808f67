import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.plans import places
from larder.sources import load

R = 6_371_008.8


def _hav(lat1, lon1, lat2, lon2):
    la1, lo1, la2, lo2 = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.minimum(h, 1.0))) / 1609


def _brute_force(spark, base, k):
    tables = [load(spark, base, n) for n in ("customer_data", "customer_address", "supplier_info", "us_cities")]
    cd, ca, si, uc = tables
    placed = places.geocode_addresses(ca, uc).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = placed.join(cd.select("customer_id"), "customer_id", "left_semi").collect()
    by_customer = {}
    for r in placed:
        by_customer.setdefault(r.customer_id, set()).add((r.lat, r.lon))
    sites = {(r.lat, r.lon) for r in places.geocode_suppliers(si, uc).collect() if r.lat is not None and r.lon is not None}
    cands = sorted(
        {(r.city_name, r.state_abbr, r.lat, r.lon) for r in places.distinct_cities(uc).collect() if r.lat is not None and r.lon is not None}
    )
    clat = np.array([c[2] for c in cands])
    clon = np.array([c[3] for c in cands])
    customers = list(by_customer.values())
    cost = np.array([min((_hav(a, b, s[0], s[1]) for a, b in pts for s in sites), default=np.inf) for pts in customers])
    out = []
    for step in range(1, k + 1):
        dist = np.full((len(customers), len(cands)), np.inf)
        for i, pts in enumerate(customers):
            for a, b in pts:
                dist[i] = np.minimum(dist[i], _hav(a, b, clat, clon))
        totals = np.minimum(cost[:, None], dist).sum(axis=0)
        best = min(range(len(cands)), key=lambda j: (totals[j], cands[j]))
        cost = np.minimum(cost, dist[:, best])
        out.append((step, *cands[best], float(cost.sum())))
    return out


def test_site_selection_matches_brute_force(spark, sf001):
    want = _brute_force(spark, sf001, 3)
    got = [tuple(r) for r in places.run_supplier_site_selection(spark, sf001).collect()][:3]
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5] == pytest.approx(w[5], rel=1e-9)


def test_places_at_one_point_tie_to_the_lowest_name(spark, sf001):
    people, addresses, suppliers, cities = (
        load(spark, sf001, n) for n in ("customer_data", "customer_address", "supplier_info", "us_cities")
    )
    # made-up second names for every place, so that each point has at least two
    twins = cities.withColumn("city_name", F.concat(F.lit(" AAA "), "city_name"))
    chosen = places.supplier_site_selection(people, addresses, suppliers, cities.unionByName(twins), k=2).collect()
    plain = places.supplier_site_selection(people, addresses, suppliers, cities, k=2).collect()
    assert [(r.lat, r.lon, r.total_miles) for r in chosen] == [(r.lat, r.lon, r.total_miles) for r in plain]
    assert all(r.city_name.startswith(" AAA ") for r in chosen)
