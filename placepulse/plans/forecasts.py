"""Early warning: which listed places are probably closed, or about to close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.operators import crossval, fitted, metrics, scoring
from placepulse.operators.releases import snapshot_diff, status_label, tag_provenance
from placepulse.operators.scoring import PlaceModel
from placepulse.plans import matrices, training
from placepulse.plans.releases import merged_truth, releases
from placepulse.session import new_table_path
from placepulse.sources import tables
from placepulse.sources.encode import encode_nested
from placepulse.sources.sinks import stage_table

VERSION = 3


def category_columns(rows: DataFrame, vocabulary: list[str]) -> tuple[DataFrame, list[str]]:
    """Add a numbered 0/1 column for each vocabulary entry, and one for all other categories."""
    hots = {f"cat_{i}": (F.col("category_simple") == v).cast("int") for i, v in enumerate([*vocabulary, "other"])}
    return rows.select("*", *[column.alias(name) for name, column in hots.items()]), list(hots)


def fit_place_model(truth: DataFrame, model: object | None = None) -> PlaceModel:
    """Fit version-3 features and a classifier, by default the balanced booster, on a truth set."""
    spark = truth.sparkSession
    rows = matrices.row_features(matrices.union_unpaired(truth, None), VERSION)
    rows = stage_table(spark, matrices.kept_columns(rows, VERSION, []), "training-rows")
    fit = matrices.fit_features(rows)
    labelled = matrices.apply_features(rows, fit).where("label is not null").withColumn("open", F.col("label").cast("int"))
    matrix, hots = category_columns(labelled, fit.vocabulary)
    features = [*matrices.FIXED_FEATURES[VERSION], *hots]
    classifier = scoring.fit_in_task(matrix, features, model or crossval.default_models()[0].model)
    state = {"vocabulary": fit.vocabulary, "median": fit.churn.median, "recency": fit.recency}
    return PlaceModel(features, classifier, state, fit.churn.rates)


def score_places(pairs: DataFrame, model: PlaceModel) -> DataFrame:
    """id, p_open and prediction of places given as release pairs (previous and current values)."""
    rows = matrices.row_features(matrices.union_unpaired(pairs, None), VERSION)
    fit = matrices.FittedFeatures(
        model.state["vocabulary"], fitted.ChurnRates(model.shares, model.state["median"]), model.state["recency"]
    )
    rows, _ = category_columns(matrices.apply_features(rows, fit), fit.vocabulary)
    return scoring.open_probability(rows, model)


def current_pairs(rel: DataFrame, previous: str, current: str) -> DataFrame:
    """One release pair for every id of the current release."""
    pairs = snapshot_diff(tables.release_rows(rel, previous), tables.release_rows(rel, current))
    return pairs.where("in_current = 1").dropDuplicates(["id"])


def score_newest_release(spark: SparkSession, root: str, model: object | None = None) -> DataFrame:
    """Probability of being open for every place of the newest release.

    The model is trained on the merged truth set of both cities and stored in
    the shared folder. Places carry no sources and emails, as in that set, and
    text in place of the brand structure, so that both are judged alike.
    """
    rel = releases(spark, root)
    previous, current = tables.latest_two_releases(rel)
    path = new_table_path(spark, "place-model")
    scoring.save_model(fit_place_model(merged_truth(spark, root).after, model), path)
    pairs = tag_provenance(current_pairs(rel, previous, current), "release").drop("in_current", "operating_status")
    pairs = encode_nested(pairs, ["brand", "base_brand", "sources", "base_sources", "emails", "base_emails"])
    return score_places(pairs, scoring.load_model(spark, path))


def closure_forecast(spark: SparkSession, root: str, models: list[crossval.TaskModel] | None = None) -> DataFrame:
    """Chance that a place open in one release is closed or gone in the next, beside what happened.

    The three newest releases are used: features compare the first two, the
    third one says what happened. Every place is scored by a model that never
    saw it. The usual quality metrics are written beside the result.
    """
    rel = releases(spark, root)
    names = tables.release_values(rel)
    if len(names) < 3:
        raise ValueError(f"need at least three releases, found {len(names)}: {names}")
    first, second, third = names[-3:]
    open_row = ~F.coalesce(F.col("operating_status") == "closed", F.lit(False))
    states = (
        rel.where(F.col("release").isin(second, third) & open_row)
        .groupBy("id")
        .agg(F.bool_or(F.col("release") == second).alias("was_open"), F.bool_or(F.col("release") == third).alias("stays"))
        .where("was_open")
        .select("id", F.col("stays").cast("int").alias("label"))
    )
    pairs = status_label(current_pairs(rel, first, second)).drop("label").join(states, "id")
    matrix = matrices.features_v3(encode_nested(pairs, ["brand", "base_brand"]), None, carry=["category_primary"])
    scored = training.cross_validate(
        training.keyed_matrix(spark, matrix, VERSION), VERSION, models or crossval.default_models()[:1]
    )
    stage_table(spark, metrics.cv_leaderboard(scored, ["model"]), "report-closure-forecast")
    return scored.select("id", (1 - F.col("open")).alias("closed_next"), (1 - F.col("p_open")).alias("p_closed"))
