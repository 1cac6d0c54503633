"""Fitted state: category vocabulary, category churn rates, recency component.

Each fit is one aggregation whose result is bounded by the number of
categories (or is a single row of moments), never by the number of places.
The transform side joins the fitted table back; Spark picks a broadcast or a
shuffle by its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def top_categories(df: DataFrame, k: int = 20, category: str = "category_primary") -> DataFrame:
    """The k most frequent non-null categories, ties by name; ``unknown`` removed after.

    Columns: category, places, rank (rank from before the removal, so k - 1
    categories may remain).
    """
    counts = (
        df.where(F.col(category).isNotNull())
        .groupBy(F.col(category).alias("category"))
        .agg(F.count(F.lit(1)).alias("places"))
    )
    top = counts.orderBy(F.desc("places"), F.asc("category")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("places"), F.asc("category")))
    )
    return ranked.where(F.col("category") != F.lit("unknown"))


def vocabulary(df: DataFrame, k: int = 20, category: str = "category_primary") -> list[str]:
    """The fitted category vocabulary as a driver-side list of at most k names."""
    return sorted(r["category"] for r in top_categories(df, k, category).collect())


@dataclass(frozen=True)
class ChurnRates:
    """Closed share per qualifying category plus the fallback median."""

    rates: DataFrame
    median: float | None


def fit_churn_rates(
    df: DataFrame,
    min_count: int = 10,
    category: str = "category_primary",
    label: str = "label",
) -> ChurnRates:
    """Closed share 1 - mean(label) of categories with at least ``min_count`` labels.

    The fallback is the unweighted median of those rates (one value per
    category); it is None when no category qualifies.
    """
    rates = (
        df.where(F.col(category).isNotNull())
        .groupBy(F.col(category).alias(category))
        .agg(F.count(F.col(label)).alias("_labelled"), F.avg(F.col(label)).alias("_mean"))
        .where(F.col("_labelled") >= min_count)
        .select(category, (F.lit(1.0) - F.col("_mean")).alias("category_churn_risk"))
    )
    median = rates.agg(F.median("category_churn_risk").alias("m")).first()["m"]
    return ChurnRates(rates, median)


def apply_churn_rates(df: DataFrame, fitted: ChurnRates, category: str = "category_primary") -> DataFrame:
    """Add category_churn_risk: the category's rate, else the median of rates."""
    joined = df.join(fitted.rates, category, "left")
    fallback = F.lit(fitted.median).cast("double")
    return joined.withColumn(
        "category_churn_risk", F.coalesce(F.col("category_churn_risk"), fallback)
    )


def category_churn_risk(
    df: DataFrame, min_count: int = 10, category: str = "category_primary", label: str = "label"
) -> DataFrame:
    """Fit churn rates on ``df`` and add category_churn_risk to every row."""
    return apply_churn_rates(df, fit_churn_rates(df, min_count, category, label), category)


@dataclass(frozen=True)
class RecencyComponent:
    """First principal component of two centred columns."""

    mean_x: float
    mean_y: float
    a: float
    b: float
    explained_variance_ratio: float | None

    def project(self, x: Column, y: Column) -> Column:
        return F.lit(self.a) * (x - F.lit(self.mean_x)) + F.lit(self.b) * (y - F.lit(self.mean_y))


def fit_recency_component(df: DataFrame, x: str, y: str) -> RecencyComponent:
    """Closed-form first component of the 2 x 2 sample covariance of x and y.

    One aggregation gives the means, variances and covariance; the
    eigenvector of the larger eigenvalue is chosen with a >= 0 (b >= 0 when
    a = 0), so the sign does not depend on a solver.
    """
    m = df.agg(
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
        F.covar_samp(x, y).alias("c"),
    ).first()
    mx, my = m["mx"] or 0.0, m["my"] or 0.0
    vx, vy, c = m["vx"] or 0.0, m["vy"] or 0.0, m["c"] or 0.0
    if any(math.isnan(v) for v in (vx, vy, c)):
        vx, vy, c = 0.0, 0.0, 0.0
    half_gap = (vx - vy) / 2.0
    largest = (vx + vy) / 2.0 + math.hypot(half_gap, c)
    if c != 0.0:
        a, b = largest - vy, c
    elif vx >= vy:
        a, b = 1.0, 0.0
    else:
        a, b = 0.0, 1.0
    norm = math.hypot(a, b)
    a, b = a / norm, b / norm
    if a < 0 or (a == 0 and b < 0):
        a, b = -a, -b
    total = vx + vy
    ratio = largest / total if total > 0 else None
    return RecencyComponent(mx, my, a, b, ratio)


def recency_pca(
    df: DataFrame,
    x: str = "days_since_latest_update",
    y: str = "avg_days_since_update",
    fitted: RecencyComponent | None = None,
) -> DataFrame:
    """Add recency_pca and explained_variance_ratio, fitting on ``df`` unless given."""
    comp = fitted or fit_recency_component(df, x, y)
    return df.withColumns(
        {
            "recency_pca": comp.project(F.col(x).cast("double"), F.col(y).cast("double")),
            "explained_variance_ratio": F.lit(comp.explained_variance_ratio).cast("double"),
        }
    )
