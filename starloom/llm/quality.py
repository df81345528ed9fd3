"""Text quality from a sparse ensemble of rules over text statistics.

Paths through small trees become conjunctive rules, an L1-regularised logistic
regression keeps the useful ones, and these are compiled into one Spark column
expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starloom.llm.words import hash_words, text_chunks

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_runs", "most_common_word", "upper", "digits", "full_stops", "other_marks",
    "marked_words", "non_ascii", "line_length", "repeated_lines",
)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord("."), ord(","), ord(";"), ord(":")])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_DIGIT & ~_STOP & ~((_BYTES >= 97) & (_BYTES <= 122))
_WIDE = _BYTES >= 128


def _per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values per text, and how often the most common one occurs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(text):
        return np.zeros(len(first) - 1), np.zeros(len(first) - 1)
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])]))
    most = np.zeros(len(first) - 1)
    np.maximum.at(most, t[new], np.diff(np.append(new, len(h))))
    return np.bincount(t[new], minlength=len(first) - 1), most


def measure_texts(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, one row per text; an empty or null text has zeros."""
    w = hash_words(texts, lower=True)
    n = np.diff(w.first).astype(np.float64)
    at_least_1 = np.maximum(n, 1)
    ends = np.concatenate([w.start, [len(w.data)]])
    edges = w.edges
    size = np.maximum(np.diff(edges), 1)
    distinct, most = _distinct(w.hashes, w.first)
    runs, at = w.windows(3)
    run_edges = np.searchsorted(at, w.first)
    distinct_runs, _ = _distinct(runs, run_edges)
    run_count = np.maximum(np.diff(run_edges), 1)
    last = w.data[w.end - 1] if len(w.end) else np.empty(0, np.uint8)
    breaks = np.flatnonzero(w.data == 10)
    line_of_word = np.searchsorted(breaks, ends[:-1])
    text_of_word = np.repeat(np.arange(len(n)), np.diff(w.first))
    starts = np.flatnonzero(np.diff(line_of_word, prepend=-1).astype(bool) | np.diff(text_of_word, prepend=-1).astype(bool))
    spread = w.hashes * (2 * (np.arange(len(w.hashes)) - np.repeat(starts, np.diff(np.append(starts, len(w.hashes))))) + 1).astype(np.uint64)
    lines = np.add.reduceat(spread, starts) if len(starts) else np.empty(0, np.uint64)
    line_edges = np.searchsorted(starts, w.first)
    distinct_lines, _ = _distinct(lines, line_edges)
    line_count = np.maximum(np.diff(line_edges), 1)
    return np.column_stack([
        np.log1p(n),
        _per_text(w.end - w.start, w.first) / at_least_1,
        distinct / at_least_1,
        1 - np.where(np.diff(run_edges) > 0, distinct_runs / run_count, 1),
        most / at_least_1,
        *(_per_text(c[w.data], edges) / size for c in (_UPPER, _DIGIT, _STOP, _MARK)),
        _per_text(_MARK[last], w.first) / at_least_1,
        _per_text(_WIDE[w.data], edges) / size,
        np.log1p(n / line_count),
        1 - np.where(np.diff(line_edges) > 0, distinct_lines / line_count, 1),
    ])


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of whole texts, in the order of STATISTICS."""
    rows = [measure_texts(part) for part in text_chunks(texts)]
    values = np.concatenate(rows) if rows else np.empty((0, len(STATISTICS)))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), pa.array(values.ravel()))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, above?, threshold) with its weight."""

    tests: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistics: Column) -> Column:
        held = F.lit(True)
        for i, above, limit in self.tests:
            held = held & (statistics[i] > limit if above else statistics[i] <= limit)
        return held


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: Column) -> Column:
        """Probability of good quality as a column expression."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, tests: tuple = ()) -> set[tuple]:
    """The tests on the way to every node below the root of a fitted tree."""
    found = {tests} if tests else set()
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        i, limit = split.featureIndex(), split.threshold()
        found |= _paths(node.leftChild(), (*tests, (i, False, limit)))
        found |= _paths(node.rightChild(), (*tests, (i, True, limit)))
    return found


def fit_rules(measured: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit the rule ensemble on rows with ``doc_id``, ``statistics`` and a ``quality`` of 0 or 1.

    At most about ``max_rows`` rows are used, chosen by a hash of the id, so that copies of a text are chosen one by one.
    Rows without quality are ignored; if only one of the two values occurs, or
    none, the model has no rules and its score is the smoothed share of ones.
    """
    rows = measured.filter(F.col("quality").isin(0, 1)).select("doc_id", "statistics", F.col("quality").cast("double").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = sizes.get(1.0, 0), sizes.get(0.0, 0)
    prior = math.log((good + 1) / (bad + 1))
    if not good or not bad:
        return RuleModel(prior, ())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sample = rows.filter(place < max_rows / (good + bad)).withColumn("features", array_to_vector("statistics")).persist()
    try:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird").fit(sample)
        found = sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))
        rules = [Rule(tests) for tests in found]
        if not rules:
            return RuleModel(prior, ())
        fired = F.array(*[r.holds(F.col("statistics")).cast("double") for r in rules])
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
        fitted = lasso.fit(sample.select("label", array_to_vector(fired).alias("features")))
        kept = tuple(Rule(r.tests, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w)
        return RuleModel(float(fitted.intercept), kept)
    finally:
        sample.unpersist()
