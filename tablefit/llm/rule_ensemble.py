"""A text-quality score from a sparse ensemble of rules.

Shallow trees over text statistics propose conjunctions of thresholds, a
lasso logistic regression keeps few of them, and the kept rules become one
Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.text_features import NAMES, text_features
from tablefit.session import cut_lineage

Rule = tuple[tuple[int, str, float], ...]

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(description: str) -> list[Rule]:
    """The conjunction of conditions on the way to every node of the trees in an ensemble's text form."""
    path: list[tuple[int, tuple[int, str, float]]] = []
    rules = []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if branch := _BRANCH.match(line):
            depth = len(branch[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(branch[2]), branch[3], float(branch[4])))]
            rules.append(tuple(sorted({p[1] for p in path})))
    return list(dict.fromkeys(rules))


def rule_column(rule: Rule, features: str) -> Column:
    """A rule as a boolean expression over the feature array."""
    condition = F.lit(True)
    for feature, sign, threshold in rule:
        value = F.col(features)[feature]
        condition = condition & (value <= threshold if sign == "<=" else value > threshold)
    return condition


@dataclass
class RuleModel:
    """Weighted rules and an intercept on the log-odds scale."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, features: str) -> Column:
        """The probability of label 1 from a column made by ``text_features``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule, features), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` labelled documents, picked by a hash of the id: (doc_id, text, label); all if there are fewer."""
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, most_rows / max(1, labels.count()))
    picked = labels.where((F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most about most_rows short rows


def fit_rules(rows: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on ``rows`` (features, label). With a single label value the score is constant: that value; 0.5 without rows."""
    rows = cut_lineage(rows.select("features", "label"))
    mean = rows.agg(F.avg("label")).first()[0]
    if mean is None or mean in (0.0, 1.0):
        return RuleModel({None: 0.0, 0.0: -20.0, 1.0: 20.0}[mean], [])
    vectors = rows.select(array_to_vector("features").alias("x"), "label")
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_rules(forest.toDebugString)
    fired = rows.select("label", array_to_vector(F.array(*(rule_column(r, "features").cast("double") for r in rules))).alias("x"))
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False).fit(fired)
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w])


def with_features(documents: DataFrame) -> DataFrame:
    """``documents`` with the statistics the rules are about."""
    return documents.withColumn("features", text_features("text"))


FEATURES = NAMES
