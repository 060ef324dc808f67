"""Suggested places compared with the edit distance to every name."""

import random

import pytest
from pyspark.sql import functions as F

from larder.operators.spelling import within_edits
from larder.plans import places
from larder.sources import load


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_pairs_equal_a_comparison_of_all(spark, edits):
    pick = random.Random(edits)
    names = {(g, "".join(pick.choices("abcñ é", k=pick.randint(0, 9)))) for g in ("x", "y") for _ in range(120)}
    texts = {(g, "".join(pick.choices("abcñ é", k=pick.randint(0, 11)))) for g in ("x", "y") for _ in range(120)}
    names |= {("x", "a long name of a place " * 40)}
    texts |= {("x", "a long nam of a place " + "a long name of a place " * 39), ("x", None), (None, "abc"), ("x", "😀abc")}
    found = within_edits(
        spark.createDataFrame(sorted(texts, key=str), "group string, text string"),
        spark.createDataFrame(sorted(names), "group string, name string"),
        edits,
    ).collect()
    want = {
        (g, t, n, edit_distance(t, n))
        for g, t in texts
        for h, n in names
        if g == h and t is not None and abs(len(t) - len(n)) <= edits and edit_distance(t, n) <= edits
    }
    assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_suggestions_for_stored_addresses(spark, request, which):
    base = request.getfixturevalue(which)
    addresses, cities = load(spark, base, "customer_address"), load(spark, base, "us_cities")
    clean = lambda c: F.lower(F.trim(c))
    names = {tuple(r) for r in cities.select(clean("state_abbr"), clean("city_name")).collect()}
    lost = places.unlocatable_addresses(addresses, cities).where("reason = 'no_match'")
    want = []
    for *row, state, city in lost.select("address_id", "customer_id", "customer_city", "customer_state", clean("customer_state"), clean("customer_city")).collect():
        near = [(edit_distance(city, n), n) for s, n in names if s == state and abs(len(n) - len(city)) <= 2]
        near = sorted(x for x in near if x[0] <= 2)
        best = [n for d, n in near if d == near[0][0]]
        want.append((*row, *((best[0], near[0][0], len(best)) if near else (None, None, 0))))
    got = [tuple(r) for r in places.run_misspelt_places(spark, base).collect()]
    assert sorted(got) == sorted(want) and any(r[4] for r in got)
