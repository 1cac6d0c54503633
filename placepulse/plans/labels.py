"""Queries over the hand-labelled tables: decoding, features, fits and profiles.

Labelled tables store nested values as JSON text. Each query decodes the
text once (``prepare_places``) and then adds features with built-in column
expressions. Fits (vocabulary, churn rates, recency component) are single
aggregations whose results are bounded by the number of categories or are
one row of moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.functions import contacts
from placepulse.operators import features as feat
from placepulse.operators import fitted, profile
from placepulse.operators.setops import union_unpaired as stack_unpaired
from placepulse.plans import matrices
from placepulse.sources import tables
from placepulse.sources.decode import normalize_places as decode_places
from placepulse.sources.sinks import stage_table

LABELLED = "labelled_pairs"
UNPAIRED = "unpaired_labels"

# Tables checked for a unique first column, in report order.
KEYED_TABLES = [
    "place_releases", "labelled_pairs", "unpaired_labels", "activity_points", "gazetteer_hits", "fold_scores",
]


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, LABELLED)


def unpaired(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, UNPAIRED)


def decoded_labelled(spark: SparkSession, root: str) -> DataFrame:
    return feat.prepare_places(labelled(spark, root))


# --- profiles of the raw tables ----------------------------------------------


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct first-column keys and a uniqueness flag for each table."""
    out = None
    for name in KEYED_TABLES:
        df = tables.read_table(spark, root, name)
        one = profile.key_uniqueness(df, df.columns[0], name)
        out = one if out is None else out.unionByName(one)
    return out


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_balance(labelled(spark, root), "label")


def presence_by_label(spark: SparkSession, root: str) -> DataFrame:
    return profile.presence_by_label(labelled(spark, root), "label")


def preview_places(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return profile.preview_places(unpaired(spark, root), n, labelled_only=True)


def staleness_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.staleness_distribution(feat.source_recency(decoded_labelled(spark, root)))


# --- decoding and per-row features -------------------------------------------


def normalize_places(spark: SparkSession, root: str) -> DataFrame:
    return decode_places(labelled(spark, root))


def impute_confidence(spark: SparkSession, root: str) -> DataFrame:
    return feat.impute_confidence(labelled(spark, root)).select(
        "id", "confidence_v3", "base_confidence", "confidence_v1"
    )


def brand_flag(spark: SparkSession, root: str) -> DataFrame:
    """is_brand by the third-version rule and is_brand_v1 by the earlier one."""
    brand = F.col("brand")
    return labelled(spark, root).select(
        "id",
        contacts.brand_flag_text(brand, strip=True).alias("is_brand"),
        contacts.brand_flag_text(brand, strip=False).alias("is_brand_v1"),
    )


def primary_category(spark: SparkSession, root: str) -> DataFrame:
    return feat.primary_category(decoded_labelled(spark, root)).select(
        "id", "category_primary", "cat_is_unknown"
    )


def top_categories(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return fitted.top_categories(decoded_labelled(spark, root), k).select(
        "category", "places", F.col("rank").cast("int").alias("rank")
    )


def category_one_hot(spark: SparkSession, root: str) -> DataFrame:
    rows = decoded_labelled(spark, root)
    vocab = fitted.vocabulary(rows)
    return feat.category_simple(rows, vocab).select("id", "category_simple")


def category_churn_risk(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    rows = decoded_labelled(spark, root)
    return fitted.category_churn_risk(rows, min_count).select("id", "category_primary", "category_churn_risk")


def delta_features(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.delta_features(feat.impute_confidence(decoded_labelled(spark, root)), "confidence_v3")
    return rows.select(
        "id", "delta_confidence", "delta_num_websites", "delta_num_socials", "delta_num_phones",
        "has_lost_website", "has_gained_website", "has_lost_social", "has_gained_social",
        "has_lost_phone", "has_gained_phone", "delta_total_contact", "has_any_loss",
    )


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.impute_confidence(decoded_labelled(spark, root))
    rows = feat.delta_features(rows, "confidence_v3")
    rows = feat.source_recency(feat.source_features(rows))
    return feat.interaction_features(rows).select(
        "id", "recency_x_loss", "recency_x_social_loss", "zombie_score", "decay_velocity", "confidence_momentum"
    )


def recency_pca(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.source_recency(decoded_labelled(spark, root))
    return fitted.recency_pca(rows).select("id", "recency_pca", "explained_variance_ratio")


def contact_depth(spark: SparkSession, root: str) -> DataFrame:
    """contact_depth of paired and unpaired rows, told apart by origin."""
    rows = stack_unpaired(labelled(spark, root), unpaired(spark, root))
    return feat.contact_depth(rows).select("id", "origin", "contact_depth")


def union_unpaired(spark: SparkSession, root: str) -> DataFrame:
    rows = stack_unpaired(labelled(spark, root), unpaired(spark, root))
    return rows.select(
        "id", F.col("label").cast("int").alias("label"), "origin", "websites", "base_websites", "emails_count"
    )


# --- cross-validation inputs -------------------------------------------------


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    from placepulse.operators.models import stratified_folds as assign

    rows = labelled(spark, root).where(F.col("label").isNotNull()).select("id", "label")
    return assign(rows, k=k, seed=seed, label="label").select("id", "label", "fold")


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    from placepulse.operators.models import balanced_weights as weigh

    rows = labelled(spark, root).where(F.col("label").isNotNull()).select("id", "label")
    return weigh(rows, label="label").select("id", "label", "weight")


# --- feature matrices ----------------------------------------------------------


def matrix(spark: SparkSession, root: str, version: int, carry: list[str] | None = None) -> DataFrame:
    """The feature matrix of a version (category_simple form, id first)."""
    if version == 1:
        return matrices.features_v1(labelled(spark, root), carry=carry)
    if version == 2:
        return matrices.features_v2(labelled(spark, root), unpaired(spark, root), carry=carry)
    if version == 3:
        return matrices.features_v3(labelled(spark, root), unpaired(spark, root), carry=carry)
    raise ValueError(f"unknown feature version {version}")


def written_matrix(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Compute a version's matrix once, write it, and return the stored table.

    The stored table has one 0/1 ``cat_<value>`` column per category value
    in name order, then ``open``; ``category_simple`` is kept alongside so
    reports need not rebuild it. Rows, feature count and open share are
    written beside it.
    """
    m = matrix(spark, root, version)
    stored = stage_table(spark, matrices.one_hot_columns(m, version, keep_category=True), f"features-v{version}")
    summary = profile.matrix_summary(stored, version, len(matrices.FIXED_FEATURES[version]))
    stage_table(spark, summary, f"features-v{version}-summary")
    return stored


def features_v1(spark: SparkSession, root: str) -> DataFrame:
    return written_matrix(spark, root, 1).select("id", *matrices.V1_FEATURES, "category_simple", "open")


def features_v2(spark: SparkSession, root: str) -> DataFrame:
    return written_matrix(spark, root, 2).select("id", *matrices.V2_FEATURES, "category_simple", "open")


def features_v3(spark: SparkSession, root: str) -> DataFrame:
    return written_matrix(spark, root, 3).select("id", *matrices.V3_FEATURES, "category_simple", "open")


def matrix_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, feature count, open share and conflict rate of each version's matrix."""
    out = None
    for version in (1, 2, 3):
        m = matrix(spark, root, version)
        one = profile.matrix_summary(m, version, len(matrices.FIXED_FEATURES[version]))
        out = one if out is None else out.unionByName(one)
    return out


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    m = matrix(spark, root, 1)
    cols = matrices.change_features(matrices.V1_FEATURES)
    return profile.target_correlations(m, cols).select(
        "feature", "correlation", "abs_correlation", "direction", F.col("rank").cast("int").alias("rank"), "top5"
    )


def class_mean_comparison(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_mean_comparison(matrix(spark, root, 1), matrices.V1_FEATURES)


def low_variance_features(spark: SparkSession, root: str, below: float = 0.01) -> DataFrame:
    wide = matrices.one_hot_columns(matrix(spark, root, 3), 3)
    cols = matrices.model_features(wide)
    return profile.low_variance_features(wide, cols, below).select(
        "feature", "variance", F.col("rank").cast("int").alias("rank")
    )


def correlated_pairs(spark: SparkSession, root: str, above: float = 0.9) -> DataFrame:
    return profile.correlated_pairs(matrix(spark, root, 3), matrices.V3_FEATURES, above)

