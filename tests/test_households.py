"""Connected groups and households compared with a plain union of sets."""

import random

import pytest

from larder.operators.components import connected
from larder.plans import places
from larder.sources import load


def merged(ids, links):
    """The smallest reachable id of each id."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_chains_stars_and_odd_links(spark):
    pick = random.Random(8)
    links = [(i, i + 1) for i in range(300)] + [(5000, 5001 + i) for i in range(400)]
    links += [(pick.randint(1000, 1999), pick.randint(1000, 1999)) for _ in range(700)]
    pick.shuffle(links)
    links = [pick.choice([(a, b), (b, a)]) for a, b in links] + links[:50]
    rows = connected(spark.createDataFrame(links + [(7, None), (None, 9), (9999, 9999)], "id long, other long")).collect()
    ids = {i for a, b in links if a != b for i in (a, b)}
    want = {i: r for i, r in merged(ids, links).items() if i != r}
    assert len(rows) == len(want) and {r.id: r.root for r in rows} == want
    assert connected(spark.createDataFrame([], "id long, other long")).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_households_of_stored_customers(spark, request, which):
    base = request.getfixturevalue(which)
    clean = lambda text: (text or "").strip(" ").lower()
    customers = load(spark, base, "customer_data").collect()
    homes = places.standardized_addresses(load(spark, base, "customer_address"), load(spark, base, "us_cities")).where("known_place").collect()
    person = {c.customer_id: (clean(c.first_name), clean(c.last_name)) for c in customers}
    holders = {}
    for c in customers:
        if clean(c.email):
            holders.setdefault(clean(c.email), []).append(c.customer_id)
    for h in homes:
        if all(person.get(h.customer_id, ("", ""))):
            holders.setdefault((*person[h.customer_id], h.clean_city, h.clean_state), []).append(h.customer_id)
    root = merged(person, [(ids[0], i) for ids in holders.values() for i in ids])
    size = {r: list(root.values()).count(r) for r in set(root.values())}
    got = places.run_customer_households(spark, base).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, r, size[r]) for i, r in root.items()) and max(size.values()) > 1
