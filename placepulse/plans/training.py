"""Model fitting, cross-validation, the experiment suite and feature selection.

Feature matrices are built once per job and written to the shared folder, with
a key for every row. Single models are MLlib fits on the stored table;
cross-validation runs one fit per task. Out-of-fold scores are written as
well, and every report is a query over that one table.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse.operators import crossval, metrics, models
from placepulse.operators.crossval import TaskModel
from placepulse.operators.task_models import BaggedStumps
from placepulse.plans import labels, matrices
from placepulse.sources.sinks import stage_table

# Feature counts tried by the size sweep.
SWEEP_SIZES = [10, 15, 20, 25, 30, 40, 49]
METRICS = ["balanced_accuracy", "roc_auc", "macro_f1", "closed_precision", "closed_recall"]
SCORE_COLUMNS = ["id", "version", "model", "fold", "open", "p_open", "prediction"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def with_row_key(m: DataFrame) -> DataFrame:
    """A matrix with a ``row_key`` for every row, its own if it has one; store it before using the key."""
    return m if "row_key" in m.columns else m.withColumn("row_key", F.monotonically_increasing_id())


def keyed_matrix(spark: SparkSession, m: DataFrame, version: int) -> DataFrame:
    """The stored matrix with one-hot columns and a ``row_key`` for every row."""
    return stage_table(spark, with_row_key(matrices.one_hot_columns(m, version)), f"matrix-v{version}")


def stored_matrix(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The keyed matrix of the hand labels; keeps category_primary for fits per fold."""
    return keyed_matrix(spark, labels.matrix(spark, root, version, ["category_primary"]), version)


def fit_report(spark: SparkSession, root: str, spec: models.ModelSpec, version: int) -> DataFrame:
    """Fit one model on every row of a version's matrix and describe it.

    One row per (model, parameter): hyper-parameters, training rows,
    coefficients or importances per feature, and the fit time in seconds.
    """
    m = stored_matrix(spark, root, version)
    features = matrices.model_features(m)
    rows = m.count()
    started = time.perf_counter()
    model = models.fit_full(m, features, spec)
    elapsed = time.perf_counter() - started
    out = models.model_summary(model, features, spec, rows) + [(spec.name, "fit_seconds", elapsed)]
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def logistic_model(spark: SparkSession, root: str) -> DataFrame:
    return fit_report(spark, root, models.logistic_spec(), 3)


def balanced_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    return fit_report(spark, root, models.balanced_boosting_spec(), 3)


def plain_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    return fit_report(spark, root, models.plain_boosting_spec(), 3)


def balanced_forest_model(spark: SparkSession, root: str) -> DataFrame:
    return fit_report(spark, root, models.balanced_forest_spec(), 1)


def cross_validate(
    m: DataFrame, version: int, specs: list[TaskModel], k: int = 5, seed: int = 42
) -> DataFrame:
    """Out-of-fold scores of several models on one keyed matrix, with shared folds."""
    folded = crossval.with_folds(m, k, seed)
    return crossval.out_of_fold_scores(folded, {"all": matrices.model_features(m)}, specs, version, k)


def undersampled_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold scores of the bagged stump ensemble on the version-1 matrix."""
    spec = TaskModel("EasyEnsemble", BaggedStumps())
    return cross_validate(stored_matrix(spark, root, 1), 1, [spec]).select(*SCORE_COLUMNS)


def out_of_fold_scores(spark: SparkSession, root: str, version: int = 3) -> DataFrame:
    """Five-fold out-of-fold scores of the balanced booster, written for the reports."""
    booster = crossval.default_models()[:1]
    return cross_validate(stored_matrix(spark, root, version), version, booster).select(*SCORE_COLUMNS)


def leaderboard(scored: DataFrame, by: list[str]) -> DataFrame:
    """Mean-over-folds metrics and rows scored per group."""
    counts = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    return metrics.cv_leaderboard(scored, by).join(counts, by).select(*by, *METRICS, "rows")


def fit_times(scored: DataFrame) -> DataFrame:
    """Fit time per version and model, all folds together."""
    fits = scored.groupBy("version", "model", "fold").agg(F.max("fit_seconds").alias("seconds"))
    return fits.groupBy("version", "model").agg(F.sum("seconds").alias("fit_seconds"))


def side_by_side(spark: SparkSession, jobs: list[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Results of jobs that run at the same time.

    A cross-validation waits for its slowest fits, one per fold; meanwhile the
    fits of another use the other cores.
    """
    with ThreadPoolExecutor(len(jobs)) as threads:
        started = [threads.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in started]


def run_experiments(
    spark: SparkSession,
    keyed: dict[int, DataFrame],
    specs: list[TaskModel] | None = None,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate models on keyed matrices by version, refine labels, and re-score.

    Rows of the newest version that the first model's scores strongly
    contradict are removed, and that version is scored again. The score
    tables, brand gap, churn segments, suspect counts, fit times and the best
    model per version are written beside the result.
    """
    specs = specs or crossval.default_models()
    newest = max(keyed)
    scored = side_by_side(
        spark, [functools.partial(cross_validate, m, version, specs, k, seed) for version, m in sorted(keyed.items())]
    )
    baseline = scored[0]
    for more in scored[1:]:
        baseline = baseline.unionByName(more)

    own = baseline.where(F.col("version") == newest)
    trusted = metrics.label_trust(own.where(F.col("model") == specs[0].name))
    suspects = stage_table(spark, trusted.where("suspect").select("row_key"), "suspect-rows")
    kept = keyed[newest].join(suspects, "row_key", "left_anti")
    refined = cross_validate(kept, newest, specs, k, seed)

    segments = [c for c in ("is_brand", "category_churn_risk") if c in keyed[newest].columns]
    if len(segments) == 2:
        with_segments = own.join(keyed[newest].select("row_key", *segments), "row_key")
        stage_table(spark, metrics.brand_gap(with_segments, ["version", "model"]), "report-brand-gap")
        stage_table(spark, metrics.churn_segment_accuracy(with_segments, ["version", "model"]), "report-churn-segments")
    stage_table(spark, metrics.suspect_counts(trusted), "report-suspects")
    stage_table(spark, fit_times(baseline), "report-fit-times")
    board = metrics.cv_leaderboard(baseline, ["version", "model"])
    stage_table(spark, metrics.best_model_per_version(board, baseline, min(keyed)), "report-best-model")

    stages = [(baseline, "baseline"), (refined, "refined")]
    first, second = (
        leaderboard(rows, ["version", "model"]).select(F.lit(name).alias("stage"), "*") for rows, name in stages
    )
    return first.unionByName(second)


def experiment_suite(
    spark: SparkSession, root: str, specs: list[TaskModel] | None = None, versions: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """The experiments on matrices of the hand labels."""
    return run_experiments(spark, {v: stored_matrix(spark, root, v) for v in versions}, specs)


def merged_city_experiments(spark: SparkSession, root: str, specs: list[TaskModel] | None = None) -> DataFrame:
    """The experiments on the version-3 matrix of both cities' merged truth sets."""
    from placepulse.plans.releases import merged_truth

    merged = matrices.features_v3(merged_truth(spark, root).after, None, carry=["category_primary"])
    return run_experiments(spark, {3: keyed_matrix(spark, merged, 3)}, specs)


def two_city_experiments(spark: SparkSession, root: str, specs: list[TaskModel] | None = None) -> DataFrame:
    """The experiments on each city's truth set and on the merged one, side by side.

    Rows and open share of each set are written beside the reports of its run.
    """
    from placepulse.plans.releases import merged_truth

    truth = merged_truth(spark, root)
    runs = {}
    for name, rows in {**truth.cities, "combined": truth.after}.items():
        m = keyed_matrix(spark, matrices.features_v3(rows, None, carry=["category_primary"]), 3)
        shares = m.agg(F.count(F.lit(1)).alias("rows"), F.avg("open").alias("open_share"))
        stage_table(spark, shares, f"report-matrix-{name}")
        runs[name] = functools.partial(run_experiments, spark, {3: m}, specs)
    found = side_by_side(spark, list(runs.values()))
    named = [rows.withColumn("dataset", F.lit(name)) for name, rows in zip(runs, found, strict=True)]
    every = functools.reduce(DataFrame.unionByName, named)
    return named_by_query(every).select("dataset", "stage", "model", *METRICS, "rows")


# Queries that describe each model's settings, by the name in score tables.
MODEL_QUERIES = {
    "CatBoost": "balanced_boosting_model",
    "XGBoost": "plain_boosting_model",
    "Logistic Regression": "logistic_model",
    "Balanced Random Forest": "balanced_forest_model",
    "EasyEnsemble": "undersampled_ensemble",
}


def named_by_query(rows: DataFrame) -> DataFrame:
    """Replace model names by those of the queries that describe the models."""
    name = F.create_map(*[F.lit(v) for pair in MODEL_QUERIES.items() for v in pair])
    return rows.withColumn("model", name[F.col("model")])


def compare_feature_versions(
    spark: SparkSession, root: str, specs: list[TaskModel] | None = None
) -> DataFrame:
    """Whether version-2 features beat version 1: both cross-validated on the same places and folds.

    Both matrices carry the key of the label row, from which the folds follow.
    All metrics, the fit times and the best model per version are written
    beside the result.
    """
    keyed = labels.labelled(spark, root).withColumn("row_key", F.monotonically_increasing_id())
    keyed = stage_table(spark, keyed, "labels-keyed")
    carry = ["category_primary", "row_key"]
    specs = specs or crossval.default_models()
    old = keyed_matrix(spark, matrices.features_v1(keyed, carry=carry), 1)
    new = keyed_matrix(spark, matrices.features_v2(keyed, carry=carry), 2)
    scored = cross_validate(old, 1, specs).unionByName(cross_validate(new, 2, specs))
    board = stage_table(spark, leaderboard(scored, ["version", "model"]), "report-leaderboard")
    stage_table(spark, fit_times(scored), "report-fit-times")
    stage_table(spark, metrics.best_model_per_version(board, scored, 1), "report-best-model")
    rows = board.where("version = 2").select("model", "rows")
    return named_by_query(metrics.version_improvement(board, 1, 2).join(rows, "model"))


def compare_five_models(spark: SparkSession, root: str) -> DataFrame:
    """Choose a classifier: five models cross-validated on the version-1 matrix.

    The matrix's size and label shares and the fit times are written beside it.
    """
    m = stored_matrix(spark, root, 1)
    scored = cross_validate(m, 1, crossval.five_models())
    shares = m.groupBy("open").agg(F.count(F.lit(1)).alias("rows"))
    shares = shares.withColumn("features", F.lit(len(matrices.model_features(m))))
    stage_table(spark, shares, "report-matrix")
    stage_table(spark, fit_times(scored), "report-fit-times")
    return leaderboard(named_by_query(scored), ["model"])


# --- feature selection -------------------------------------------------------


IMPORTANCE_SCHEMA = (
    "feature string, importance double, rank int, is_top boolean, is_bottom boolean, removal_candidate boolean"
)


def importance_rows(m: DataFrame, top: int = 20, bottom: int = 10, cut: float = 0.005) -> list[tuple]:
    """Impurity importances of an unweighted 200-tree forest on a matrix.

    One tuple per feature: importance, rank (1 = most important, ties by
    name), and whether it is in the top, the bottom, or below the removal
    cut-off.
    """
    features = matrices.model_features(m)
    values = models.fit_full(m, features, models.plain_forest_spec()).featureImportances.toArray()
    ranked = sorted(zip(features, map(float, values)), key=lambda fv: (-fv[1], fv[0]))
    n = len(ranked)
    return [(f, v, i + 1, i < top, i >= n - bottom, v < cut) for i, (f, v) in enumerate(ranked)]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return spark.createDataFrame(importance_rows(stored_matrix(spark, root, 1)), IMPORTANCE_SCHEMA)


def sweep_sizes(
    m: DataFrame, ranking: list[str], sizes: list[int] = SWEEP_SIZES, spec: TaskModel | None = None, k: int = 5
) -> list[tuple[int, float]]:
    """(n_features, mean-over-folds balanced accuracy) of the booster on the top-n features."""
    tried = sorted({min(n, len(ranking)) for n in sizes})
    sets = {str(n): ranking[:n] for n in tried}
    models_tried = [spec or crossval.default_models()[0]]
    scored = crossval.out_of_fold_scores(crossval.with_folds(m, k), sets, models_tried, 1, k)
    board = metrics.cv_leaderboard(scored, ["feature_set"]).collect()
    return sorted((int(r["feature_set"]), float(r["balanced_accuracy"])) for r in board)


def ranking_and_sweep(m: DataFrame) -> tuple[list[tuple], list[tuple[int, float]]]:
    """The importance ranking of a matrix's features and the booster's size sweep over it."""
    ranked = importance_rows(m)
    return ranked, sweep_sizes(m, [row[0] for row in ranked])


def feature_count_sweep(spark: SparkSession, root: str) -> DataFrame:
    _, sweep = ranking_and_sweep(stored_matrix(spark, root, 1))
    return spark.createDataFrame(sweep, "n_features int, balanced_accuracy double")


def choose_size(sweep: list[tuple[int, float]]) -> int:
    """The smallest size with the best score."""
    best = max(score for _, score in sweep)
    return min(n for n, score in sweep if score == best)


def select_features_from(m: DataFrame, ranking: list[str], sweep: list[tuple[int, float]]) -> DataFrame:
    """Cut a matrix to id, the recommended features and open.

    The recommended set is the top-n features for the first best size if it
    is below the largest size tried, otherwise every ranked feature.
    """
    n = choose_size(sweep)
    largest = max(size for size, _ in sweep)
    chosen = ranking[:n] if n < largest else ranking
    return m.select("id", *[F.col(f"`{c}`") for c in chosen], "open")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    m = stored_matrix(spark, root, 1)
    ranked, sweep = ranking_and_sweep(m)
    return select_features_from(m, [row[0] for row in ranked], sweep)


def feature_selection_study(spark: SparkSession, root: str) -> DataFrame:
    """Importance ranking, size sweep and the recommended cut, as one report.

    One row per ranked feature: importance, rank, and whether the
    recommended matrix keeps it; ``best_n`` and ``best_balanced_accuracy``
    repeat the sweep's choice on every row. The cut matrix itself is written.
    """
    m = stored_matrix(spark, root, 1)
    ranked, sweep = ranking_and_sweep(m)
    cut = select_features_from(m, [row[0] for row in ranked], sweep)
    stage_table(spark, cut, "matrix-v1-selected")
    kept = set(cut.columns) - {"id", "open"}
    best_n = choose_size(sweep)
    return spark.createDataFrame(ranked, IMPORTANCE_SCHEMA).select(
        "feature",
        "importance",
        "rank",
        F.col("feature").isin(*kept).alias("selected"),
        F.lit(best_n).alias("best_n"),
        F.lit(dict(sweep)[best_n]).alias("best_balanced_accuracy"),
    )
