"""Text quality scores from a few readable rules.

Small trees are grown on simple statistics of labelled texts: word length,
share of symbols, of upper case, of distinct words and the like. Every way
from a root to a node is a rule, a conjunction of bounds such as "many symbols
and few distinct words". A logistic regression with a penalty on absolute
weights keeps few of the rules. What it keeps is turned into one Spark
expression, so all texts are scored inside the JVM, and a reader can see why.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm.toxicity import held_out

# Labelled texts that the rules are fitted on, at most, drawn by a hash of the
# id, so that the same corpus gives the same rules.
MOST_LABELLED = 20_000
THRESHOLD = 0.5

TREES = 40
DEPTH = 3
RATE = 0.3
# Bounds tried per statistic, and texts that a node must hold.
BOUNDS = 32
LEAST_TEXTS = 10
PENALTY = 2e-3
STEPS = 1500

# (statistic, whether above the bound, bound)
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all are numbers, also for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, r"\n+")

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars

    return {
        "characters": F.length(text).cast("double"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": F.size(words) / F.size(lines),
        "upper_case": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "sentence_marks": share(r"[.,;:?'\"]+"),
        "symbols": share(r"[^\p{L}\p{M}\p{Nd}\s.,;:?'\"-]+"),
    }


@dataclass
class Rule:
    """A conjunction of bounds and what it adds to the log odds."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return np.all([(columns[name] > bound) == above for name, above, bound in self.conditions], axis=0)

    def expression(self) -> Column:
        held = F.lit(True)
        for name, above, bound in self.conditions:
            held = held & (F.col(name) > bound if above else F.col(name) <= bound)
        return F.when(held, F.lit(self.weight)).otherwise(0.0)


@dataclass
class QualityModel:
    """Weighted rules over text statistics."""

    rules: list[Rule]
    bias: float

    def score(self) -> Column:
        """Estimated probability of good quality, from columns named like the statistics."""
        odds = F.lit(self.bias)
        for rule in self.rules:
            odds = odds + rule.expression()
        return 1 / (1 + F.exp(-odds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def grow_rules(columns: dict[str, np.ndarray], good: np.ndarray) -> list[Rule]:
    """Rules of boosted trees: one for every node below the roots, without repeats."""
    names = list(columns)
    bounds = {n: np.unique(np.quantile(columns[n], np.linspace(0, 1, BOUNDS + 2)[1:-1])) for n in names}
    # A value's bin is the number of bounds below it.
    bins = {n: np.searchsorted(bounds[n], columns[n], side="left") for n in names}
    odds = np.zeros(len(good))
    rules: dict[tuple[Condition, ...], None] = {}

    def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, way: tuple[Condition, ...]) -> None:
        best = (1e-6, "", 0)
        total, weight = slope[rows].sum(), curve[rows].sum()
        for name in names if len(way) < DEPTH else []:
            own, size = bins[name][rows], len(bounds[name]) + 1
            held = np.bincount(own, minlength=size).cumsum()[:-1]
            low, under = (np.bincount(own, v[rows], size).cumsum()[:-1] for v in (slope, curve))
            gain = low**2 / (under + 1) + (total - low) ** 2 / (weight - under + 1) - total**2 / (weight + 1)
            gain[(held < LEAST_TEXTS) | (len(rows) - held < LEAST_TEXTS)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (float(gain.max()), name, int(gain.argmax()))
        _, name, place = best
        if not name:
            odds[rows] += RATE * total / (weight + 1)
            return
        bound = float(bounds[name][place])
        above = bins[name][rows] > place
        for side in (False, True):
            condition = (*way, (name, side, bound))
            rules[tuple(sorted(condition))] = None
            grow(rows[above == side], slope, curve, condition)

    for _ in range(TREES):
        chance = _sigmoid(odds)
        grow(np.arange(len(good)), good - chance, chance * (1 - chance), ())
    return [Rule(conditions) for conditions in rules]


def fit(columns: dict[str, np.ndarray], good: np.ndarray) -> QualityModel:
    """Weigh the rules of trees grown on the given texts.

    ``columns`` holds the statistics, ``good`` the labels 0 and 1. Without
    labels of both kinds every text gets the share of good ones as its score.
    """
    share = min(max(float(good.mean()) if len(good) else 0.5, 1e-3), 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(good)) < 2 or not (rules := grow_rules(columns, good)):
        return QualityModel([], bias)
    held = np.array([rule.holds(columns) for rule in rules], dtype=np.float64).T
    centre = held.mean(axis=0)
    held -= centre
    # Accelerated proximal steps; the curvature of the loss is at most a quarter of the rules' own.
    rate = 4 / max(np.linalg.norm(held, 2) ** 2 / len(good), 1e-9)
    weights = ahead = np.zeros(len(rules))
    pace = 1.0
    for _ in range(STEPS):
        slope = _sigmoid(held @ ahead + bias) - good
        stepped = ahead - rate * (held.T @ slope) / len(good)
        stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * PENALTY, 0)
        bias -= float(slope.mean())
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = stepped + (pace - 1) / faster * (stepped - weights)
        weights, pace = stepped, faster
    kept = [Rule(rules[i].conditions, float(weights[i])) for i in np.flatnonzero(weights)]
    return QualityModel(kept, bias - float(centre @ weights))


def fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled documents outside the held-out third.

    ``labels`` has doc_id and quality (1 good, 0 bad). Rows without an id or a
    label are left out; of repeated ids one row counts.
    """
    given = labels.where(~held_out()).where("doc_id is not null and quality is not null")
    drawn = given.groupBy("doc_id").agg(F.max("quality").alias("good"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    statistics = text_statistics(F.col("text"))
    own = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    own = own.select("doc_id", "good", F.struct(*[c.alias(n) for n, c in statistics.items()]).alias("found"))
    rows = own.groupBy("doc_id").agg(F.min("good").alias("good"), F.min("found").alias("found")).collect()
    rows = sorted(rows, key=lambda row: row.doc_id)
    columns = {n: np.array([row.found[n] for row in rows], dtype=np.float64) for n in statistics}
    return fit(columns, np.array([row.good for row in rows], dtype=np.float64))


def score_texts(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document (doc_id, text): doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null and empty texts are scored by their statistics like all others. Every
    row gives one row; other columns are left out.
    """
    columns = [column.alias(name) for name, column in text_statistics(F.col("text")).items()]
    scored = docs.select("doc_id", *columns).withColumn("score", model.score())
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
