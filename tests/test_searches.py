"""Search reports compared with a plain walk through every session and recipe."""

import collections
import datetime as dt
import math
import random

import pytest
import regex

from larder.plans import clickstream, searches
from larder.sources import load

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def words(text):
    return set(WORD.findall(text.lower()))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_unmet_searches_equal_a_look_at_every_recipe(spark, request, which):
    base = request.getfixturevalue(which)
    held = [words(" ".join([r.recipe_name, *(t for t in r.tag_list or [] if t)])) for r in load(spark, base, "recipe").collect()]
    asked = collections.defaultdict(list)
    for r in clickstream.searches(load(spark, base, "website_activity")).collect():
        asked[r.phrase].append(r.session_id)
    want = {
        (phrase, len(by), len(set(by) - {None}))
        for phrase, by in asked.items()
        if words(phrase) and not any(words(phrase) <= h for h in held)
    }
    got = searches.run_unmet_searches(spark, base).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_answers_need_every_word_whatever_the_order(spark):
    held = ["a b c d", "b e", "c é", "a f g h", "i"]
    asked = ["a", "z", "a b", "b a d", "a e", "b c e", "é c", "e c", "a f g h", "a f g i", "a z", "h g a", "i i"]
    split = lambda texts, name: spark.createDataFrame([(sorted(set(t.split())),) for t in texts], f"{name} array<string>")
    got = {" ".join(r.words) for r in searches.answered(split(asked, "words"), split(held, "held")).collect()}
    assert got == {" ".join(sorted(set(t.split()))) for t in asked if any(set(t.split()) <= set(h.split()) for h in held)}


def plain_results(phrases, texts, n=5):
    """Phrase and rank -> (recipe, score), by scoring every recipe for every phrase."""
    mean = sum(map(len, texts.values())) / max(1, len(texts))
    counts = {recipe: collections.Counter(text) for recipe, text in texts.items()}
    holders = collections.Counter(word for count in counts.values() for word in count)
    rarity = {word: math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) for word, d in holders.items()}
    index = collections.defaultdict(dict)
    for recipe, count in counts.items():
        for word, times in count.items():
            index[word][recipe] = rarity[word] * 2.2 * times / (times + 0.3 + 0.9 * len(texts[recipe]) / mean)
    results = {}
    for phrase in phrases:
        total = collections.Counter()
        for word in sorted(words(phrase)):
            total.update(index.get(word, {}))
        best = sorted((-round(score, 4), recipe) for recipe, score in total.items())[:n]
        results |= {(phrase, rank): (recipe, -score) for rank, (score, recipe) in enumerate(best, 1)}
    return results


def same_results(rows, want):
    got = {(r.phrase, r.rank): (r.recipe_id, r.score) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[key][0] == want[key][0] and abs(got[key][1] - want[key][1]) < 1e-9 for key in want)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_search_results_equal_scoring_every_recipe(spark, request, which):
    base = request.getfixturevalue(which)
    texts = {}
    for r in load(spark, base, "recipe").collect():
        parts = [r.recipe_name, *(r.tag_list or []), r.description]
        texts[r.recipe_id] = WORD.findall(" ".join(part for part in parts if part is not None).lower())
    phrases = {r.phrase for r in clickstream.searches(load(spark, base, "website_activity")).select("phrase").distinct().collect()}
    same_results(searches.run_search_results(spark, base).collect(), plain_results(phrases, texts))


def test_best_matches_among_common_and_rare_words(spark):
    pick = random.Random(4)
    made_up = "a b c d e f g h i j k l".split()
    texts = {i: pick.choices(made_up, [2.0**-k for k in range(12)], k=pick.randint(0, 30)) for i in range(600)}
    table = [(i, " ".join(text), None, None) for i, text in texts.items()]
    recipes = spark.createDataFrame(table, "recipe_id long, recipe_name string, tag_list array<string>, description string")
    phrases = {" ".join(sorted(pick.sample([*made_up, "unknown"], pick.randint(1, 6)))) for _ in range(150)}
    asked = spark.createDataFrame([(phrase.split(),) for phrase in phrases], "words array<string>")
    found = searches.best_matches(asked, searches.word_matches(recipes), 5)
    same_results(found.selectExpr("concat_ws(' ', words) phrase", "rank", "recipe_id", "score").collect(), plain_results(phrases, texts))
    assert searches.best_matches(asked, searches.word_matches(recipes.limit(0)), 5).count() == 0


def test_long_searches_and_texts_are_scored_like_short_ones(spark, monkeypatch):
    monkeypatch.setattr(searches, "MOST_ASKED", 3)
    monkeypatch.setattr(searches, "MOST_HELD", 4)
    test_best_matches_among_common_and_rare_words(spark)


def plain_outcomes(steps):
    """``steps``: (session, time, id, phrase or None, recipe or None, is search)."""
    counts = collections.defaultdict(list)
    for session in {s[0] for s in steps if s[0] is not None}:
        waiting = None
        for _, _, _, phrase, recipe, is_search in sorted(s for s in steps if s[0] == session):
            if is_search:
                waiting = phrase or None
                if waiting:
                    counts[waiting].append(None)
            elif recipe is not None and waiting:
                counts[waiting][-1] = recipe
                waiting = None
    rows = set()
    for phrase, led in counts.items():
        views = collections.Counter(r for r in led if r is not None)
        rows.add((phrase, len(led), sum(views.values()), min(views, key=lambda r: (-views[r], r)) if views else None))
    return rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_search_outcomes_equal_a_walk_through_each_session(spark, request, which):
    base = request.getfixturevalue(which)
    events = load(spark, base, "website_activity")
    phrases = {r.event_id: r.phrase for r in clickstream.searches(events).collect()}
    steps = [
        (r.session_id or None, r.event_timestamp, r.event_id, phrases.get(r.event_id, ""), r.recipe_id or 0 if r.recipe_id is not None else None, r.kind == "search")
        for r in clickstream.kinds(events, "search", "view_recipe").collect()
        if r.session_id is not None
    ]
    # None cannot be ordered beside numbers; ids are distinct, so nothing after them is compared.
    got = searches.run_search_outcomes(spark, base).collect()
    assert len({r.phrase for r in got}) == len(got) and {tuple(r) for r in got} == plain_outcomes(steps)


def test_a_search_without_words_still_ends_the_one_before(spark):
    start = dt.datetime(2026, 7, 1, 12)
    made_up = [
        (1, '{"event": "search", "query": "soup"}'),
        (2, '{"event": "pageview"}'),
        (3, '{"event": "view_recipe", "recipe_id": null}'),
        (4, '{"event": "VIEW_RECIPE", "recipe_id": "9"}'),
        (5, '{"event": "view_recipe", "recipe_id": 8}'),
        (6, '{"event": "search", "query": " Soup"}'),
        (7, '{"event": "search", "query": 5}'),
        (8, '{"event": "view_recipe", "recipe_id": 7}'),
        (9, '{"event": "search", "query": "soup"}'),
    ]
    rows = [(i, "s", start + dt.timedelta(minutes=7 * i), text) for i, text in made_up]
    events = spark.createDataFrame(rows + rows[:4], "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string")
    assert [tuple(r) for r in searches.search_outcomes(events).collect()] == [("soup", 3, 1, 9)]
