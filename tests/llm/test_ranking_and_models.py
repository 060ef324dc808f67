"""Ranked search, whitening and the language model, held against plain versions of themselves."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import byte_words, language_model, text_search, whitening

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SPACED = re.compile("[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def made_up_texts(n, seed=3, words=120):
    """Random texts for these tests, with common and rare words and some odd rows."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünder", "ÑU", "a-b", "x y", "THE", "the"]
    shares = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, words), p=shares / shares.sum())) for _ in range(n)]
    return texts + [None, "", "  \n\t", "!!! ???", texts[0], texts[0], "w1 " * 3000, "\x1fw1\x00w2 w3"]


@pytest.mark.parametrize("codes, rule", [(byte_words.SPACED, SPACED), (byte_words.ALPHANUMERIC, ALPHANUMERIC)])
def test_word_hashes_tell_the_same_words_apart_as_the_pattern(codes, rule):
    import pyarrow as pa

    texts = made_up_texts(30) + ["ends here", "", "Here too"]
    hashes, row = byte_words.word_hashes(pa.array(texts, pa.string()), codes)
    spoken = [(i, word) for i, text in enumerate(texts) for word in rule.findall((text or "").translate(LOWER))]
    assert row.tolist() == [i for i, _ in spoken]
    assert len(set(zip(hashes.tolist(), (w for _, w in spoken)))) == len(set(hashes.tolist())) == len({w for _, w in spoken})


def plain_search(documents, items, k):
    """Every document scored for every item."""
    counts = [(i, collections.Counter(ALPHANUMERIC.findall((text or "").translate(LOWER)))) for i, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    out = set()
    for item, text in set(items):
        scores = []
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for _, c in counts) + 1))) for w in words}
        for (doc, count), size in zip(counts, sizes):
            m = 75 + 25 * size * n // total if total else 0
            score = sum(weight[w] * (10**9 * count[w] // (1000 * count[w] + 12 * m)) for w in words if w in count)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, at + 1, doc, -score) for at, (score, doc) in enumerate(sorted(scores)[:k])}
    return out


def test_search_equals_scoring_every_text(spark, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_BYTES", 60_000)
    documents = list(enumerate(made_up_texts(600)))
    items = [(1, "w0 w1 w2 the w300"), (2, "w7 w7 w7 Ünder"), (3, None), (4, ""), (5, "nowhere"), (6, documents[0][1])]
    items += [(1, "w0 w1 w2 the w300"), (7, "w0"), (None, "w5 w6"), (8, "w0 w1 w2 w3 w4 w5 w6 w399 w398")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in documents], "doc_id long, text string, score int, query string")
    index = text_search.index_texts(table.repartition(3))
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (1, 20):
        rows = text_search.search_texts(index, asked, k).collect()
        assert {tuple(r) for r in rows} == plain_search(documents, items, k)


def test_search_of_nothing_finds_nothing(spark):
    no_documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    assert text_search.search_texts(text_search.index_texts(no_documents), items).count() == 0
    assert text_search.search_texts(text_search.index_texts(one), items.where("false")).count() == 0
    assert [r.doc_id for r in text_search.search_texts(text_search.index_texts(one), items).collect()] == [1]


def test_wide_blocks_unpack_to_what_went_in():
    import pyarrow as pa

    texts = ["common " * (70_000 if i == 5 else 1 + i % 300) if i % 2 or i < 10 else "other" for i in range(900)]
    row = text_search.pack_shard(pa.array(range(900)), pa.array(texts))
    shard = text_search.Shard(row, (900, 100_000))
    hashes = {w: byte_words.word_hashes(pa.array([w]), byte_words.ALPHANUMERIC)[0][0] for w in ("common", "other")}
    for name, value in hashes.items():
        word = int(np.searchsorted(shard.words, value))
        found, counts = shard.unpack(np.arange(shard.block_start[word], shard.block_start[word] + shard.block_count[word]))
        want = {i: t.split().count(name) for i, t in enumerate(texts) if name in t}
        assert dict(zip(found.tolist(), counts.tolist())) == want


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_whitened_vectors_match_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = np.rint(rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50).astype(int) + 1_000_000
    x[:, 7] = x[:, 2]  # one direction without variance
    odd = [(900, None), (901, []), (902, [1, 2])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = whitening.whiten(vectors_of(spark, rows + odd), 32).toPandas()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == want.shape
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-7)
    assert np.allclose(np.sort(got.explained.unique())[::-1], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == exact
    assert got.identity_error.max() < 1e-9 and (got.n == 400).all()


def test_equal_eigenvalues_get_orthogonal_components():
    for matrix in (np.eye(9), np.diag([4.0, 4, 4, 1, 1, 0, 0]), np.ones((6, 6))):
        values, vectors = whitening.leading_components(matrix, len(matrix))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-12)


def test_vectors_without_variance_have_no_component(spark):
    assert whitening.whiten(vectors_of(spark, [(1, [5, 5]), (2, [5, 5])])).count() == 0
    assert whitening.whiten(vectors_of(spark, [])).count() == 0
    assert whitening.whiten(vectors_of(spark, [(1, None)])).count() == 0


def test_unusable_vectors_are_passed_over(spark):
    rows = [(1, [0.5, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0]), (6, [-0.01, 1e30])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    scaled = table.select("vec_id", whitening.scaled("embedding").alias("vector")).collect()
    assert {r.vec_id: r.vector for r in scaled} == {1: [1_000_032, 1_000_064], 2: None, 3: None, 4: None, 5: None, 6: None}


def test_word_counts_behind_the_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "RANGE_WORDS", 3_000)
    texts = list(enumerate(made_up_texts(500)))
    learned = {i for i, _ in texts if i % 3}
    table = spark.createDataFrame([(i, t, "mine", i) for i, t in texts], "doc_id long, text string, score string, range long")
    rows = language_model.score_texts(table.repartition(3), F.col("doc_id") % 3 != 0).collect()
    spoken = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t in texts}
    counts = collections.Counter(w for i in learned for w in spoken[i])
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    for r in rows:
        words = spoken[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.range == r.doc_id
        assert r.text == texts[r.doc_id][1]


def test_no_other_weights_explain_the_held_out_words_better():
    rng = np.random.default_rng(2)
    cells = [(3, int(a), int(b), int(n)) for a, b, n in rng.integers([-8, -8, 50], [40, 30, 900], (40, 3))]
    cells += [(3, language_model.NEVER, 5, 3000), (3, language_model.NEVER, language_model.NEVER, 700)]
    table = np.array(cells)
    ratios = np.where(table[:, 1:3] == language_model.NEVER, 0, 2.0 ** (table[:, 1:3] / language_model.STEPS))

    def likelihood(weights):
        return (np.log(ratios @ weights[:2] + weights[2]) * table[:, 3]).sum() + np.log(weights).sum()

    found = language_model.learn_weights(cells)
    assert np.allclose(found.sum(axis=1), 1)
    grid = [(a / 40, b / 40, (40 - a - b) / 40) for a in range(1, 39) for b in range(1, 40 - a)]
    assert likelihood(found[3]) >= max(likelihood(np.array(w)) for w in grid) - 1e-6


def test_sequences_seen_before_score_higher_than_by_counts_alone(spark):
    rng = np.random.default_rng(1)
    follows = {f"v{i}": [f"v{(i * 7 + j) % 50}" for j in range(3)] for i in range(50)}

    def text():
        words = ["v0"]
        for _ in range(40):
            words.append(str(rng.choice(follows[words[-1]])))
        return " ".join(words)

    table = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    rows = language_model.score_texts(table, F.col("doc_id") >= 40).where("doc_id < 40").collect()
    # Each word has three followers: close to log10(3) a word, against log10(50) by counts.
    assert all(r.score > r.base_score / 2 for r in rows)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = language_model.score_texts(table, F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(3, 0, 0, 0, 0), (1, 0, 0, 0, 0)]
    assert language_model.score_texts(table.where("false"), F.lit(True)).count() == 0
