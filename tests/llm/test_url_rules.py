"""Mined address rules against all combinations, on made-up addresses."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from larder.llm import url_rules


def blocked_by_brute_force(decided, pages, support, confidence):
    """Pages that hold any combination which is frequent and almost always blocked."""
    tokens = sorted(set().union(*(held for held, _ in decided)))
    rules = []
    for size in range(1, len(tokens) + 1):
        for chosen in map(set, combinations(tokens, size)):
            verdicts = [verdict for held, verdict in decided if chosen <= held]
            blocked = verdicts.count("block")
            if blocked and blocked >= support * len(decided) and blocked >= confidence * len(verdicts):
                rules.append(chosen)
    return [any(rule <= held for rule in rules) for held in pages]


def test_mined_rules_equal_all_combinations(spark):
    pick = random.Random(8)
    decided = []
    for _ in range(400):
        held = {token for token in "abcdefg" if pick.random() < 0.5}
        held |= {"p", "q"} if "a" in held else set()
        bad = {"a", "b", "c", "d"} <= held or {"e", "f"} <= held and pick.random() < 0.97
        decided.append((held | {"all"}, "block" if bad else "allow"))
    table = spark.createDataFrame([(sorted(t), v) for t, v in decided], "tokens array<string>, verdict string")
    mined = url_rules.mine_block_rules(table, 0.02, 0.9)
    assert any(len(combination) == 4 for combination in mined.combinations)
    pages = [{t for t in ("p", "q", "all", *"abcdefg") if pick.random() < 0.6} for _ in range(300)]
    found = url_rules.matches_any(url_rules.items_of(F.col("tokens"), mined.items), mined.combinations)
    rows = spark.createDataFrame([(i, sorted(p)) for i, p in enumerate(pages)], "page int, tokens array<string>")
    got = [row.found for row in rows.select("page", found.alias("found")).orderBy("page").collect()]
    assert got == blocked_by_brute_force(decided, pages, 0.02, 0.9) and 0 < sum(got) < len(got)


def test_long_shared_paths_are_mined_as_one_item(spark):
    shared = "/".join(f"part{i}" for i in range(60))
    urls = [f"http://shop{i % 2}.com/{'de' if i % 3 else 'fr'}/{shared}/{i}" for i in range(300)]
    urls += [f"http://other.net/de/{shared}", f"http://other.net/fr/{shared}", "http://other.net/de"]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    verdict = {row.url: row.verdict for row in url_rules.judge_pages(pages).collect()}
    assert [verdict[url] for url in urls[-3:]] == ["block", "allow", "block"]
