import random

import pytest

from coinlake.llm import rule_ensemble as R


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: plain prose is good, shouted or full of signs is bad."""
    pick = random.Random(2)
    words = "the river runs past an old mill and its small garden while two boats wait".split()
    docs, labels = [], []
    for i in range(300):
        text = " ".join(pick.choices(words, k=pick.randrange(5, 60)))
        bad = i % 3 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", "$$$ ")
        docs.append((i, text, "own"))
        labels.append((i, int(not bad)))
    docs += [(1000, None, "own"), (1001, "", "own"), (1001, "", "own"), (1002, "word " * 200_000, "own"), (None, "no id", "own")]
    return spark.createDataFrame(docs, "doc_id long, text string, stats string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    model = R.fit(docs, labels.where("doc_id % 5 <> 0"))
    assert 0 < len(model.weights) < 40
    scores = R.quality_scores(docs, model).toPandas()
    assert len(scores) == docs.count() and scores["score"].between(0, 1).all()
    held = scores.merge(labels.where("doc_id % 5 = 0").toPandas(), on="doc_id")
    assert ((held["score"] >= 0.5) == (held["quality"] == 1)).mean() > 0.95


def test_labels_of_one_kind_or_none_give_one_score(tables):
    docs, labels = tables
    for chosen, low, high in ((labels.where("quality = 1"), 0.9, 1), (labels.where("quality = 0"), 0, 0.1), (labels.limit(0), 0.5, 0.5)):
        model = R.fit(docs, chosen)
        scores = {r["score"] for r in R.quality_scores(docs.limit(5), model).collect()}
        assert len(scores) == 1 and low <= scores.pop() <= high


def test_rules_are_the_ways_to_the_nodes():
    description = """RandomForestClassificationModel: numTrees=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 0 <= 0.25)
      Predict: 0.0
     Else (feature 0 > 0.25)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 1 <= 1.0E-4)
     Predict: 0.0
    Else (feature 1 > 1.0E-4)
     Predict: 1.0
"""
    assert R.tree_rules(description, ["a", "b"]) == {
        (("a", "<=", 0.5),),
        (("a", "<=", 0.25),),
        (("a", "<=", 0.5), ("a", ">", 0.25)),
        (("a", ">", 0.5),),
        (("b", "<=", 1e-4),),
        (("b", ">", 1e-4),),
    }
