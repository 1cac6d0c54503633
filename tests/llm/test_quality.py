"""Quality rules: held-out accuracy, agreement of rules and Spark expression, odd rows."""

from __future__ import annotations

import numpy as np

from placepulse.llm import quality, toxicity


def test_rules_tell_menus_from_prose(spark):
    chance = np.random.default_rng(1)
    good = chance.random(900) < 0.7
    words = np.array(["tree", "river", "walks", "under", "seven", "bridges", "and", "sings", "slowly", "home"])
    texts = [" ".join(chance.choice(words, 40)) + "." if g else " | ".join(chance.choice(words[:4], 40)) for g in good]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, symbols string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = quality.fit_on(docs, labels)
    assert 0 < len(model.rules) < 30
    found = quality.score_texts(docs, model).where(toxicity.held_out()).collect()
    assert len(found) > 200
    assert np.mean([r.predicted == int(good[r.doc_id]) for r in found]) > 0.98

    odd = spark.createDataFrame([(None, None, ""), (1, "", ""), (1, "", ""), (2, "ß|" * 100_000, "")], docs.schema)
    scores = quality.score_texts(odd, model).collect()
    assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
    repeated = labels.union(labels).unionByName(spark.createDataFrame([(None, 1), (5, None)], labels.schema))
    assert quality.fit_on(docs.union(docs), repeated) == model


def test_without_labels_every_text_gets_the_same_score(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        scores = {r.score for r in quality.score_texts(docs, quality.fit_on(docs, given)).collect()}
        assert len(scores) == 1 and 0 < scores.pop() < 1
