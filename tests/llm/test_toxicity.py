"""Learned toxicity scores on held-out labels, and scores of texts that grow by a word."""

import os

import numpy as np
from pyspark.sql import functions as F

from larder.llm import toxicity
from larder.llm.labelled import held_out_ids


def test_held_out_labels_are_found_in_short_and_long_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.learn_toxicity(documents, labels)
    held_out = documents.join(labels.select("doc_id", "toxic"), "doc_id").where(held_out_ids())
    scored = toxicity.score_toxicity(held_out, model)
    rows = scored.select("toxic", "predicted", (F.length("text") > 3000).alias("long")).collect()
    for long in (False, True):
        toxic, clean = ([r.predicted for r in rows if r.long == long and r.toxic == mark] for mark in (1, 0))
        assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.03


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in toxicity.score_toxicity(documents, model).collect()] == [0, 0]


def test_one_more_word_hardly_changes_a_score():
    # Made-up text with an insult in its middle.
    words = [f"word{i}" for i in range(1500)]
    words[300] = "idiot"
    near = toxicity.Landmarks(["idiot", "moron"])
    model = toxicity.ToxicityModel(near.words, np.array([1.0, 1.0, -0.1]), 20.0, 0.0, -0.5)
    scores = model.scores(*near.describe([" ".join(words[:n]) for n in range(310, 1500)]))
    assert np.abs(np.diff(scores)).max() < 0.2


def test_landmarks_of_many_letters_stay_small():
    # Made-up words of 1,500 different letters.
    words = ["".join(chr(0x4E00 + 5 * i + k) for k in range(5)) for i in range(300)]
    near = toxicity.Landmarks(words)
    alike = near.likeness([toxicity.marked(word) for word in words])
    assert np.allclose(np.diag(alike), 1, atol=1e-5) and np.allclose(alike - np.diag(np.diag(alike)), 0)
