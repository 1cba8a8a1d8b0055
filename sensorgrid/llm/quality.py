"""Quality classifier made of few readable rules.

Shallow trees are grown on text statistics of labelled documents.  Every path
from a root to a node is a conjunctive rule ("mark_share > 0.1 and upper_share
<= 0.2").  A logistic regression with a lasso penalty weighs the rules and drops
most of them; the rest become one Spark column expression, so scoring needs no
model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.statistics import STATISTICS

TREES = 20
DEPTH = 3
PENALTY = 0.002

Condition = tuple[str, str, float]
_BRANCH = re.compile(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


@dataclass(frozen=True)
class Rule:
    """Conditions on statistics that must all hold."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in self.conditions]
        return reduce(Column.__and__, tests)

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {value:.4g}" for name, sign, value in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights whose rules hold."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path of a forest, from the text in which Spark describes its trees."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if found := _BRANCH.fullmatch(line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (names[int(found[3])], found[4], float(found[5])))]
            rules[Rule(tuple(sorted({condition for _, condition in path})))] = None
        elif "Tree " in line:
            path = []
    return list(rules)


def fit_rules(examples: DataFrame, label_col: str = "label", trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 7) -> RuleEnsemble:
    """Rules and weights from rows of STATISTICS with a 0/1 label; null labels don't count.

    Without labelled rows every score is 0.5; with one class only, its smoothed rate.
    """
    examples = examples.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    totals = examples.agg(F.count("*").alias("n"), F.sum("label").alias("good")).first()
    good = totals.good or 0.0
    if not 0 < good < totals.n:
        return RuleEnsemble(math.log((good + 1) / (totals.n - good + 1)), ())
    table = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples).select("label", "features", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(table)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble(math.log(good / (totals.n - good)), ())
    held = F.array(*[F.when(rule.column(), 1.0).otherwise(0.0) for rule in rules])
    table = table.select("label", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(table)
    weights = tuple((rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight)
    return RuleEnsemble(float(lasso.intercept), weights)
