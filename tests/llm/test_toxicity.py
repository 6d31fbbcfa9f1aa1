"""The tagger's probabilities against all taggings of short texts, and its scores on held-out documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from rankforge.llm import toxicity
from rankforge.llm.words import Powers

ODD = [None, "", " \n\t ", "one", "12 34", "x" * 5000, "same text here", "same text here", "É! è\n\n  ça va"]


def test_recurrence_over_blocks():
    rng = np.random.default_rng(3)
    for count in (1, 255, 256, 257, 70_000):
        a, b, c, d = rng.random((4, count)) + [[0], [0], [0], [0.1]]
        x, expected = 0.0, []
        for t in range(count):
            x = (a[t] * x + b[t]) / (c[t] * x + d[t])
            expected.append(x)
        assert np.allclose(toxicity.follow(a, b, c, d), expected, rtol=1e-12)


def test_probabilities_over_all_taggings():
    values = [b"a b c d", b"", b"a", b"e f a a b"]
    words = toxicity.read_words(values, Powers())
    rng = np.random.default_rng(5)
    tagger = toxicity.ToxicTagger(rng.normal(size=1 << 18), -0.5, 0.3, -0.8, 1.1)
    scores = tagger.bias + tagger.weights[words.features].sum(axis=1)
    change = np.array([[0, tagger.enter], [tagger.leave, tagger.stay]])
    expected = []
    for text in range(len(values)):
        own = scores[words.text == text]
        chance, total = np.zeros(len(own)), 0.0
        for tags in product((0, 1), repeat=len(own)):
            weight = np.exp(own @ np.array(tags) + sum(change[i, j] for i, j in zip(tags, tags[1:])))
            chance, total = chance + weight * np.array(tags), total + weight
        expected += [*(chance / total)]
    assert np.allclose(tagger.probabilities(words), expected)


def test_scores_and_spans_of_held_out_documents(spark):
    # The words are made up; "grob" and what starts with "zank" stand for insults.
    rng, rows = random.Random(1), []
    for i in range(600):
        words = ["".join(rng.choice(["ta", "lo", "mi", "re", "su", "né"]) for _ in range(3)) for _ in range(rng.randint(20, 90))]
        if i % 4 == 0:
            for _ in range(5):
                words[rng.randrange(len(words))] = rng.choice(["grob", "Zank" + rng.choice(["en", "te", "is", "ov"])])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, label int")
    seen, held = data.where("doc_id < 450"), data.where("doc_id >= 450")
    tagger = toxicity.learn_tagger(seen, seen)
    weights = toxicity.fit_document_score(toxicity.tag_documents(seen, tagger).join(seen.select("doc_id", "label"), "doc_id"))
    scored = toxicity.score_documents(toxicity.tag_documents(held, tagger), weights)
    assert scored.join(held, "doc_id").where("predicted = label").count() >= 147
    texts = {i: text for i, text, _ in rows}
    found = [texts[r.doc_id][slice(*map(int, s.split(":")))] for r in scored.collect() for s in r.spans.split(",") if s]
    insults = [all(w == "grob" or w.startswith("Zank") for w in part.split()) for part in found]
    assert len(found) > 100 and np.mean(insults) > 0.98

    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for model in (tagger, None):
        result = toxicity.score_documents(toxicity.tag_documents(odd, model), weights).collect()
        assert len(result) == len(ODD) and not [r for r in result if not r.score < 0.5]


def test_no_labels_no_tagger(spark):
    data = spark.createDataFrame([(1, "a b", 0), (2, None, 1)], "doc_id long, text string, label int")
    assert toxicity.learn_tagger(data, data) is None
    assert toxicity.tag_documents(data.where("doc_id > 9"), None).count() == 0
    assert len(toxicity.fit_document_score(toxicity.tag_documents(data, None).selectExpr("*", "0 AS label"))) == 4
