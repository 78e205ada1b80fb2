"""Document quality by a sparse ensemble of rules that runs as one column expression.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root is a rule, a conjunction of comparisons; lasso logistic regression over the
rules drops most of them, and the remaining weights compile into a Spark
column, so scoring needs no model object and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

import pyspark.sql.functions as F
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from lakeshore.llm.columns import bind, whitespace_words

#: What a text is judged by; each is 0 for a text without words.
STATISTICS = ["log_words", "word_length", "distinct_words", "adjacent_repeats", "marks", "capitals", "distinct_lines"]

Comparison = tuple[int, str, float]
Rule = tuple[Comparison, ...]


def text_statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a whole text."""
    body = F.coalesce(text, F.lit(""))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(body, pattern, ""))

    def measure(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1)).cast("double")
        repeats = F.aggregate(words, F.struct(F.lit("").alias("last"), F.lit(0).alias("n")), lambda state, w: F.struct(
            w.alias("last"), (state["n"] + (state["last"] == w).cast("int")).alias("n")))["n"]
        lines = F.split(body, "\n")
        size = F.greatest(F.length(body), F.lit(1))
        values = [F.log1p(F.size(words).cast("double")), F.length(F.array_join(words, "")) / n, F.size(F.array_distinct(words)) / n, repeats / n,
                  (F.length(body) - without(r"[^\p{L}\p{N}\s.,;:'-]+")) / size, (F.length(body) - without(r"\p{Lu}+")) / size,
                  F.size(F.array_distinct(lines)) / F.size(lines)]
        return F.struct(*[v.cast("double").alias(s) for s, v in zip(STATISTICS, values, strict=True)])

    return bind(whitespace_words(text), measure)


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root, of any length, in the printed form of a tree ensemble."""
    rules, path = set(), []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [(depth, c) for depth, c in path if depth < len(indent)] + [(len(indent), (int(feature), sign, float(threshold)))]
        rules.add(tuple(c for _, c in path))
    return rules


def holds(rule: Rule, statistics: Column) -> Column:
    return reduce(Column.__and__, [
        statistics[STATISTICS[f]] <= F.lit(t) if sign == "<=" else statistics[STATISTICS[f]] > F.lit(t) for f, sign, t in rule])


@dataclass
class RuleEnsemble:
    offset: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 as a column expression over a statistics struct."""
        terms = [F.when(holds(rule, statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.offset))))


def fit_rule_ensemble(labelled: DataFrame, statistics: str, label: str, n_trees: int = 10, depth: int = 3, penalty: float = 1e-3) -> RuleEnsemble:
    """Learns from rows with a statistics struct and a 0/1 ``label``; rows without a label are ignored.

    With only one of the labels, or no row at all, every text scores 0.5.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(statistics).alias("s"))
    if rows.select("label").distinct().count() < 2:
        return RuleEnsemble()
    vectors = rows.select("label", "s", array_to_vector(F.array(*[F.col("s")[s] for s in STATISTICS])).alias("features")).cache()
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=3, subsamplingRate=0.8).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    truth = vectors.select("label", array_to_vector(F.array(*[holds(r, F.col("s")).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(truth)
    vectors.unpersist()
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w})
