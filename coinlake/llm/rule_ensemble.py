"""Quality of documents from a sparse ensemble of rules.

Shallow trees over text statistics suggest rules, each the conditions on the
way to one node. A logistic regression with an L1 penalty keeps the few that
matter and weighs them. The result is a Spark column: scoring runs no model.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.common import stored

FIT_ROWS = 20_000  # labelled documents that the model is fitted on, at most
TREES, DEPTH = 24, 3
PENALTY = 0.002  # of the weights' absolute values
_NODE = re.compile(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

Rule = tuple[tuple[str, str, float], ...]  # statistic, sign and limit of each condition


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a text in ``text`` and the struct ``stats`` about it.

    Each statistic is a number for any text; shares of nothing are 0.
    """
    words, lines = F.split("text", r"[\x20\x09-\x0D]+"), F.split("text", "\n")
    counted = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_words", words).withColumn("_lines", lines)
    n_chars, n_words, n_lines = F.length("text"), F.size("_words"), F.size("_lines")
    letters = F.length(F.regexp_replace("text", r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", ""))
    stats = {
        "words": n_words,
        "word_length": _share(n_chars, n_words),
        "line_words": _share(n_words, n_lines),
        "letters": _share(letters, n_chars),
        "capitals": _share(_matches("[A-Z]"), n_chars),
        "digits": _share(_matches("[0-9]"), n_chars),
        "signs": _share(_matches(r"[#*$%&|<>{}\[\]=_~^\\/@+]"), n_chars),
        "shouts": _share(_matches("[!?]"), n_words),
        "stops": _share(_matches(r"[.,;:]"), n_words),
        "different_words": _share(F.size(F.array_distinct("_words")), n_words),
        "different_lines": _share(F.size(F.array_distinct("_lines")), n_lines),
    }
    named = F.struct(*(c.cast("double").alias(name) for name, c in stats.items())).alias("stats")
    return counted.select(*(c for c in docs.columns if c != "stats"), named)


@dataclass
class RuleEnsemble:
    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of good quality as a column over ``stats``."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    parts = [F.col(f"stats.{name}") <= limit if sign == "<=" else F.col(f"stats.{name}") > limit for name, sign, limit in rule]
    return reduce(and_, parts)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The conditions on the way to every node of the trees that
    ``toDebugString`` describes; of several limits in one direction only the
    narrowest stays."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if found := _NODE.match(line):
            indent, feature, sign, limit = len(found[1]), int(found[2]), found[3], float(found[4])
            path = [(i, c) for i, c in path if i < indent] + [(indent, (names[feature], sign, limit))]
            narrowest: dict[tuple[str, str], float] = {}
            for _, (name, way, at) in path:
                pick = min if way == "<=" else max
                narrowest[name, way] = pick(at, narrowest.get((name, way), at))
            rules.add(tuple(sorted((*key, at) for key, at in narrowest.items())))
    return rules


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> RuleEnsemble:
    """Learn rules and weights from ``labels`` (``doc_id, quality``: 1 is good).

    At most ``rows`` labelled documents are used, chosen by a hash of their id.
    Without good or without bad ones every text gets the same score.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))  # small by its limit
    known = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality"))
    known = stored(known.select("quality", "stats"), "quality-statistics")
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if not 0 < good < n:
        return RuleEnsemble(-4.0 if n and not good else 4.0 if n else 0.0, {})

    names = known.schema["stats"].dataType.names
    flat = known.select("quality", *(F.col(f"stats.{name}").alias(name) for name in names))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(flat)
    forest = RandomForestClassifier(labelCol="quality", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=max(1, n // 1000), seed=1)
    rules = sorted(tree_rules(forest.fit(table).toDebugString, names))

    fired = known.select("quality", *(holds(rule).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)))
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("quality", "features")
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50)
    model = lasso.fit(fired)
    return RuleEnsemble(float(model.intercept), {rule: float(w) for rule, w in zip(rules, model.coefficients) if w})


def quality_scores(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every row; null counts as an empty text."""
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score().alias("score"))
