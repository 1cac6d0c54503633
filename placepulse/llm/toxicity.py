"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Nobody labels a crawl in full, so the classifier never needs clean examples:
it learns from positive texts and from a mix of both kinds. The risk of
calling a clean text toxic is estimated on the mix and corrected by what the
toxic share of it contributes; the corrected part cannot really be negative,
so training steps back whenever it becomes so (non-negative
positive-unlabelled learning). Features are the distinct words of the whole
text; a penalty on the absolute weights leaves few words with any weight.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm.batches import BYTES_PER_BATCH, map_rows

# Texts that the classifier is fitted on, at most, of each kind. They are
# drawn by a hash of the id, so the same corpus gives the same model.
MOST_POSITIVE = 3000
MOST_UNLABELLED = 9000
# A word must stand in this many confirmed texts to be a feature.
LEAST_TEXTS = 3
THRESHOLD = 0.7

STEPS = 400
RATE = 0.1
# Penalties on the weights to choose from, the strongest first.
PENALTIES = (3.2e-3, 1.6e-3, 8e-4, 4e-4, 2e-4)

_WORD = re.compile(r"[^\W\d_]+")
Words = tuple[str, ...]


def words_of(text: str | None) -> set[str]:
    """Distinct words in lower case, letters only."""
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """A linear classifier over word presence."""

    weights: dict[str, float]
    bias: float

    def margin(self, words: Iterable[str]) -> float:
        """Log odds that a text of these distinct words is toxic."""
        known = self.weights
        return self.bias + sum(known[w] for w in words if w in known)

    def score(self, text: str | None) -> float:
        """Estimated probability, 0 to 1, that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(words_of(text)), -500, 500))))


class _Texts:
    """Word presence of some texts as a sparse matrix: one entry per text and word."""

    def __init__(self, texts: list[Words], places: dict[str, int]):
        held = [np.array([places[w] for w in words if w in places], dtype=np.int32) for words in texts]
        self.rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(h) for h in held])
        self.columns = np.concatenate([np.empty(0, dtype=np.int32), *held])
        self.size = len(texts)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.size) + bias

    def pull(self, slopes: np.ndarray, features: int) -> np.ndarray:
        """Gradient of the weights and, last, the bias, from each text's slope."""
        return np.append(np.bincount(self.columns, slopes[self.rows], features), slopes.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def descend(
    known: _Texts, mixed: _Texts, prior: float, start: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Weights and bias of least corrected risk, with a penalty on each absolute weight."""
    n = len(penalties)
    theta = np.append(np.zeros(n), start)
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, STEPS + 1):
        on_known = known.margins(theta[:-1], theta[-1])
        on_mixed = mixed.margins(theta[:-1], theta[-1])
        # Logistic loss: missed toxic texts, and clean texts called toxic.
        clean_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_known).mean()
        clean = mixed.pull(_sigmoid(on_mixed) / mixed.size, n)
        clean -= known.pull(prior * _sigmoid(on_known) / known.size, n)
        toxic = known.pull(-prior * _sigmoid(-on_known) / known.size, n)
        gradient = toxic + clean if clean_risk >= 0 else -clean
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        scale = np.sqrt(second / (1 - 0.999**step)) + 1e-8
        theta -= RATE * first / (1 - 0.9**step) / scale
        shrink = RATE * penalties / scale[:-1]
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - shrink, 0)
    return theta[:-1], float(theta[-1])


def fit_words(positive: list[Words], unlabelled: list[Words], prior: float, penalty: float) -> ToxicityModel:
    """Fit twice with one penalty.

    The first fit picks the words. The second one divides the penalty of each
    by its squared weight: clear words get their full weight, so that one of
    them is enough, and chance words lose theirs.
    """
    counts, among = (Counter(chain.from_iterable(texts)) for texts in (positive, unlabelled))
    # A word of toxic texts only is 1 / prior times as common in confirmed
    # texts as in the mix, a neutral one just as common; those are left out.
    bound = prior**-0.25 * len(positive) / len(unlabelled)
    vocabulary = sorted(w for w, n in counts.items() if n >= LEAST_TEXTS and n >= bound * among[w])
    penalties, bias = np.full(len(vocabulary), penalty), float(np.log(prior / (1 - prior)))
    for _ in range(2):
        places = {w: i for i, w in enumerate(vocabulary)}
        weights, bias = descend(_Texts(positive, places), _Texts(unlabelled, places), prior, bias, penalties)
        kept = np.flatnonzero(weights)
        vocabulary, weights = [vocabulary[i] for i in kept], weights[kept]
        penalties = penalty / weights**2
    return ToxicityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), bias)


def error_rate(model: ToxicityModel, positive: list[Words], unlabelled: list[Words], prior: float) -> float:
    """Share of wrong decisions, estimated without clean examples."""
    bound = np.log(THRESHOLD / (1 - THRESHOLD))
    found, called = (np.mean([model.margin(w) >= bound for w in texts]) for texts in (positive, unlabelled))
    return float(prior * (1 - found) + max(0.0, called - prior * found))


def fit(positive: list[Words], unlabelled: list[Words], prior: float) -> ToxicityModel:
    """Fit on the distinct words of confirmed and unlabelled texts; ``prior`` is the toxic share of the latter.

    The penalty is the one that errs least on the half of these texts that
    trial fits do not see. Without confirmed or unlabelled texts every score
    is the prior.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    if not positive or not unlabelled:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    # Copies of one text are no further evidence for its words.
    positive = sorted({tuple(sorted(words)) for words in positive})
    penalty = PENALTIES[0]
    if min(len(positive), len(unlabelled)) > 1:
        seen, unseen = ((positive[i::2], unlabelled[i::2]) for i in (0, 1))
        penalty = min(PENALTIES, key=lambda p: error_rate(fit_words(*seen, prior, p), *unseen, prior))
    return fit_words(positive, unlabelled, prior, penalty)


def draw(docs: DataFrame, ids: DataFrame, most: int) -> list[Words]:
    """Distinct words of at most ``most`` documents among ``ids``, by a hash of the id.

    Of rows that share an id, however many, one text is taken.
    """
    drawn = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def words(texts: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in texts:
            yield doc_id, sorted(words_of(text))

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_rows(rows, f"doc_id {kind}, words array<string>", words).groupBy("doc_id").agg(F.min("words").alias("words"))
    # Interned, so that texts share the words that they have in common.
    held = [(r.doc_id, tuple(map(sys.intern, r.words))) for r in found.toLocalIterator()]
    return [own for _, own in sorted(held)]


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of documents outside the held-out third.

    ``labels`` has doc_id and toxic; only its confirmed toxic ids and, for the
    prior, the share of them are used. Rows without an id or a label are left out.
    """
    given = labels.where(~held_out()).where("doc_id is not null and toxic is not null")
    prior = given.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    positive = draw(docs, given.where("toxic = 1").select("doc_id"), MOST_POSITIVE)
    others = docs.where(~held_out()).where("doc_id is not null").select("doc_id")
    return fit(positive, draw(docs, others, MOST_UNLABELLED), prior)


def score_texts(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are scored; null and empty ones get the score of no words at
    all. Other columns are kept; earlier columns of the two names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("score", "predicted")])
    place = kept.columns.index(text_column)

    def score(rows: Iterator[tuple]) -> Iterable[tuple]:
        for row in rows:
            value = model.score(row[place])
            yield *row, value, int(value >= threshold)

    schema = kept.limit(0).selectExpr("*", "double(0) as score", "int(0) as predicted").schema
    return map_rows(kept, schema, score)


def drop_toxic_texts(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged.

    Only texts go to Python and only scores come back, beside the rows that
    they belong to: nothing is joined, so no text is shuffled.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.where(score("text") < threshold)
