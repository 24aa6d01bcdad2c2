"""Held-out accuracy of the text models on the labelled documents, and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.language_id import ByteNetwork, fit_languages, identify_languages
from tidewater.llm.line_quality import LineField, fit_quality, quality
from tidewater.llm.shared import fold, table
from tidewater.llm.toxicity import SeverityModel, drop_toxic, fit_toxicity, score_toxicity

ODD = [(1, None), (2, ""), (3, "\n \n"), (4, "123 !?"), (5, "word " * 40_000), (5, "é")]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id")) == 0
    return docs.where(~held_out), docs.where(held_out), labels


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_toxicity_held_out(tables, odd):
    known, held_out, labels = tables
    model = fit_toxicity(known, labels)
    rows = score_toxicity(held_out, model).join(labels.withColumnRenamed("toxic", "label"), "doc_id").collect()
    clean = [row.toxic for row in rows if not row.label]
    assert sum(clean) <= 0.005 * len(clean)
    # About one label in sixty calls a text toxic that holds no toxic word.
    assert sum(row.toxic == bool(row.label) for row in rows) >= 0.975 * len(rows)
    assert all(0 <= row.severity <= 2 for row in rows)
    assert drop_toxic(odd, model).count() == len(ODD)


def test_quality_held_out(tables, odd):
    known, held_out, labels = tables
    score = quality(fit_quality(known, labels))
    rows = held_out.select("doc_id", score("text").alias("score")).join(labels, "doc_id").collect()
    assert sum((row.score >= 0.3) == bool(row.quality) for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row[0] <= 1 for row in odd.select(score("text")).collect())


def test_language_held_out(tables, odd):
    known, held_out, _ = tables
    network = fit_languages(known)
    rows = identify_languages(held_out, network).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
    found = identify_languages(odd, network).collect()
    assert [row.lang_pred == "und" for row in found] == [True] * 4 + [False] * 2


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    score, stay = rng.normal(size=(1, 4)), 0.7
    total = good = same = 0
    for path in np.ndindex(2, 2, 2, 2):
        path = np.array(path)
        agree = path[1:] == path[:-1]
        weight = np.exp(score[0] @ path + stay * agree.sum())
        total, good, same = total + weight, good + weight * path, same + weight * agree
    found = LineField.marginals(score, np.array([4]), stay)
    assert np.allclose(found[0][0], good / total) and np.allclose(found[1][0], same / total)


def test_models_without_examples(spark, odd):
    assert SeverityModel.fit([]).above("anything")[0] < 0.5
    assert LineField.fit([]).scores(["a", None]).tolist() == [0.5, 0.5]
    assert {row.lang_pred for row in identify_languages(odd, ByteNetwork.fit([])).collect()} == {"und"}


def test_texts_of_very_many_lines_are_learned_and_scored():
    from tidewater.llm.line_quality import LineField
    # Made-up texts: one label goes to sentences, the other to single marks.
    good, bad = "A line that reads like a sentence.\n", "###\n"
    field = LineField.fit([(good * k, 1) for k in range(1, 30)] + [(bad * k, 0) for k in range(1, 30)] + [(good * 9000, 1)])
    scores = field.scores([good * 20_000, bad * 20_000, good, bad, None])
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 > scores[3]
