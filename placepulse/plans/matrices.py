"""Feature matrices of versions 1, 2 and 3.

Each version is a *fit* step (category vocabulary, category churn rates,
recency component; each bounded by the number of categories or a single row
of moments) followed by a *transform* step of projections and one
size-checked broadcast join. Fitting uses every row, unlabelled ones
included; rows without a label are dropped afterwards and ``label`` becomes
``open``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.recency import AS_OF
from placepulse.operators import features as feat
from placepulse.operators import fitted
from placepulse.operators.setops import union_unpaired
from placepulse.sources.sinks import stage_table

V1_FEATURES = [
    "has_website", "has_social", "has_phone", "contact_depth", "is_brand", "confidence",
    "num_sources", "source_has_msft", "is_cross_verified", "days_since_latest_update",
    "avg_days_since_update", "has_facebook", "has_instagram", "has_conflicting_websites",
    "len_socials", "cat_is_unknown", "delta_confidence", "delta_num_websites",
    "delta_num_socials", "delta_num_phones", "has_lost_website", "has_gained_website",
    "has_lost_social", "has_gained_social", "has_lost_phone", "has_gained_phone",
    "delta_total_contact", "has_any_loss",
]

V2_FEATURES = [
    "confidence", "is_brand", "num_sources", "source_has_msft", "is_cross_verified",
    "has_website", "has_social", "has_phone", "contact_depth", "cat_is_unknown",
    "category_churn_risk", "delta_confidence", "delta_num_socials", "delta_total_contact",
    "has_gained_social", "has_lost_social", "has_any_loss", "recency_pca", "recency_x_loss",
    "recency_x_social_loss", "zombie_score", "decay_velocity", "confidence_momentum",
    "digital_congruence",
]

V3_FEATURES = V2_FEATURES + [
    "log_days_since_update", "is_stale_6mo", "is_stale_1yr", "is_stale_2yr",
    "recency_bucket", "brand_x_stale", "nonbrand_stale_risk",
]

FIXED_FEATURES = {1: V1_FEATURES, 2: V2_FEATURES, 3: V3_FEATURES}

# Change features of version 1: names holding one of these parts.
CHANGE_MARKERS = ["delta", "has_lost", "has_gained", "has_any"]


def change_features(columns: list[str]) -> list[str]:
    """Columns whose names mark them as change features."""
    return [c for c in columns if any(m in c for m in CHANGE_MARKERS)]


def row_features(df: DataFrame, version: int, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every row-level feature of a version on a decoded table (no fitting)."""
    out = feat.impute_confidence(df)
    confidence = "confidence_v3" if version >= 3 else "confidence_v1"
    out = feat.source_features(out)
    out = feat.source_recency(out, as_of)
    out = feat.digital_presence(out)
    out = feat.social_platforms(out)
    out = feat.contact_depth(out)
    out = feat.website_conflict(out)
    out = feat.brand_flag(out, version)
    out = feat.primary_category(out)
    out = feat.delta_features(out, confidence)
    out = out.withColumn("confidence", F.col(confidence))
    if version >= 2:
        out = feat.interaction_features(out)
        out = feat.digital_congruence(out)
    if version >= 3:
        out = feat.staleness_features(out)
        out = feat.brand_staleness(out)
    return out


def _finish(df: DataFrame, version: int, extra: list[str]) -> DataFrame:
    labelled = df.where(F.col("label").isNotNull()).withColumn("open", F.col("label").cast("int"))
    return labelled.select("id", *FIXED_FEATURES[version], "category_simple", "open", *extra)


def features_v1(
    labelled: DataFrame, as_of: dt.date | str = AS_OF, carry: list[str] | None = None
) -> DataFrame:
    """Version-1 matrix: 28 fixed features, category_simple and open."""
    rows = stage_table(
        labelled.sparkSession,
        kept_columns(row_features(feat.prepare_places(labelled), 1, as_of), 1, carry or []),
        "rows-v1",
    )
    vocab = fitted.vocabulary(rows)
    rows = feat.category_simple(rows, vocab)
    return _finish(rows, 1, carry or [])


def kept_columns(rows: DataFrame, version: int, extra: list[str]) -> DataFrame:
    """Only what the fits and the final matrix read, so the stored rows hold no JSON text."""
    wanted = ["id", "label", "category_primary", "days_since_latest_update", "avg_days_since_update"]
    wanted += FIXED_FEATURES[version] + list(extra)
    present = list(dict.fromkeys(c for c in wanted if c in rows.columns))
    return rows.select(*present)


@dataclass(frozen=True)
class FittedFeatures:
    """What versions 2 and 3 learn from a whole table, to be applied to its own or to other rows."""

    vocabulary: list[str]
    churn: fitted.ChurnRates
    recency: fitted.RecencyComponent


def fit_features(rows: DataFrame) -> FittedFeatures:
    """Vocabulary, closed shares per category and recency component of rows with row features."""
    return FittedFeatures(
        fitted.vocabulary(rows),
        fitted.fit_churn_rates(rows),
        fitted.fit_recency_component(rows, "days_since_latest_update", "avg_days_since_update"),
    )


def apply_features(rows: DataFrame, fit: FittedFeatures) -> DataFrame:
    """Add the fitted columns to rows with row features."""
    rows = fitted.apply_churn_rates(feat.category_simple(rows, fit.vocabulary), fit.churn)
    return fitted.recency_pca(rows, fitted=fit.recency).drop("explained_variance_ratio")


def _fit_and_transform(rows: DataFrame, version: int, extra: list[str]) -> DataFrame:
    # Three fits and the final projection read the same decoded rows.
    rows = stage_table(rows.sparkSession, kept_columns(rows, version, extra), f"rows-v{version}")
    return _finish(apply_features(rows, fit_features(rows)), version, extra)


def features_v2(
    labelled: DataFrame,
    unpaired: DataFrame | None = None,
    as_of: dt.date | str = AS_OF,
    carry: list[str] | None = None,
) -> DataFrame:
    """Version-2 matrix from paired and (optionally) unpaired labels."""
    rows = row_features(union_unpaired(labelled, unpaired), 2, as_of)
    return _fit_and_transform(rows, 2, carry or [])


def features_v3(
    labelled: DataFrame,
    unpaired: DataFrame | None = None,
    as_of: dt.date | str = AS_OF,
    carry: list[str] | None = None,
) -> DataFrame:
    """Version-3 matrix: version 2 plus staleness and brand terms, version-3 rules.

    ``carry`` names input columns passed through to the output (for example
    ``source_dataset`` of a merged truth set).
    """
    rows = row_features(union_unpaired(labelled, unpaired), 3, as_of)
    return _fit_and_transform(rows, 3, carry or [])


def one_hot_columns(
    matrix: DataFrame, version: int, target: str = "open", keep_category: bool = False
) -> DataFrame:
    """The written form of a matrix: fixed features, one cat_<value> per value, then open.

    The values come from one small distinct query over category_simple (at
    most the vocabulary plus ``other``); names are quoted, so a category
    spelled like another column cannot collide in SQL, and the column order
    is by value name. With ``keep_category`` the text column stays as well.

    Two categories may differ in case alone, and so may their columns; the
    session is made case-sensitive for them.
    """
    matrix.sparkSession.conf.set("spark.sql.caseSensitive", "true")
    values = sorted(
        r["category_simple"] for r in matrix.select("category_simple").distinct().collect()
    )
    keep = [c for c in matrix.columns if c not in ("category_simple", target)]
    hots = [
        F.when(F.col("category_simple") == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"cat_{v}")
        for v in values
    ]
    tail = [F.col("category_simple")] if keep_category else []
    return matrix.select(*[F.col(f"`{c}`") for c in keep], *hots, F.col(target), *tail)


def model_features(matrix: DataFrame, target: str = "open") -> list[str]:
    """Feature columns of a written matrix: everything but id, open and carried text."""
    skip = {"id", target, "source_dataset", "category_simple", "category_primary", "row_key", "fold"}
    return [c for c in matrix.columns if c not in skip]
