"""Reports over a stored table of out-of-fold scores.

The score table has one row per (id, version, model): the fold that scored
it, the label ``open``, ``p_open`` and ``prediction``, plus ``is_brand`` and
``category_churn_risk`` for the segment reports. Every report is one or two
aggregations grouped by (version, model[, fold]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.operators import metrics
from placepulse.sources import tables
from placepulse.sources.sinks import stage_table

FOLD_SCORES = "fold_scores"
BY = ["version", "model"]


def fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, FOLD_SCORES)


def model_rows(scored: DataFrame, model: str, version: int) -> DataFrame:
    return scored.where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(version)))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(fold_scores(spark, root), BY)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(fold_scores(spark, root), BY)


def cv_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cv_leaderboard(fold_scores(spark, root), BY)


def refine_labels(
    spark: SparkSession, root: str, model: str = "CatBoost", version: int = 3, threshold: float = 0.90
) -> DataFrame:
    """Rows the booster does not strongly contradict, one per id (suspects removed).

    Suspect rows per label and the least trusted labels are written beside the result.
    """
    rows = model_rows(fold_scores(spark, root), model, version)
    stage_table(spark, metrics.suspect_counts(metrics.label_trust(rows, threshold)), "suspect-counts")
    stage_table(spark, metrics.worst_labels(rows, 10, threshold), "worst-labels")
    return metrics.refine_labels(rows, threshold)


def suspect_counts(
    spark: SparkSession, root: str, model: str = "CatBoost", version: int = 3, threshold: float = 0.90
) -> DataFrame:
    """Suspect rows per label value, the count reported alongside the refinement."""
    rows = model_rows(fold_scores(spark, root), model, version)
    return metrics.suspect_counts(metrics.label_trust(rows, threshold))


def worst_labels(
    spark: SparkSession, root: str, model: str = "CatBoost", version: int = 3, k: int = 10, threshold: float = 0.90
) -> DataFrame:
    return metrics.worst_labels(model_rows(fold_scores(spark, root), model, version), k, threshold)


def brand_gap(spark: SparkSession, root: str) -> DataFrame:
    return metrics.brand_gap(fold_scores(spark, root), BY)


def churn_segment_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.churn_segment_accuracy(fold_scores(spark, root), BY)


def version_improvement(spark: SparkSession, root: str, base: int = 2, new: int = 3) -> DataFrame:
    board = metrics.cv_leaderboard(fold_scores(spark, root), BY)
    return metrics.version_improvement(board, base, new)


def best_model_per_version(spark: SparkSession, root: str, baseline: int = 2) -> DataFrame:
    scored = fold_scores(spark, root)
    board = metrics.cv_leaderboard(scored, BY)
    return metrics.best_model_per_version(board, scored, baseline)
