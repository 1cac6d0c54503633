"""Folds, class weights and classifiers on Spark MLlib.

Training is distributed by MLlib, for one model on a table of any size; only
model parameters and per-class counts reach the driver. Cross-validation, with
many small fits, is in ``crossval``.

Fold assignment ranks rows inside each class by a seeded hash. A window
partitioned by the label alone would put a whole class in one task, so ranks
are computed per (class, hash range) and shifted by the row counts of the
lower ranges, a table of at most a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placepulse.operators.newton import NewtonLogistic
from placepulse.sources.sinks import checkpointed

# Rows of a training partition above which there are more partitions than cores.
PARTITION_ROWS = 1_000_000
# A forest keeps each row's node in every tree. Otherwise each level sends every
# row down all trees again from their roots, most of the time of a deep forest.
KNOWN_NODES = {"cacheNodeIds": True, "checkpointInterval": -1}
# Hash ranges used to rank rows within a class: 2 ** RANGE_BITS ranges.
RANGE_BITS = 10

# --- ranking, folds, weights -------------------------------------------------


def hash_rank(df: DataFrame, by: str, seed: int) -> DataFrame:
    """Add ``_rank`` (1, 2, ...) within each value of ``by``, in the order of a seeded hash.

    The hash covers every column but ``by``, so it does not depend on the
    label. Exact repeats of a row are ranked one after the other in any order,
    which cannot change the result.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns if c != by])
    keyed = df.withColumns({"_h": h, "_range": F.shiftright(h, 64 - RANGE_BITS)})
    sizes = keyed.groupBy(by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy(by, "_range").orderBy("_h"))
    ranked = keyed.withColumn("_local", local).join(offsets, [by, "_range"])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_local")).drop(
        "_h", "_range", "_offset", "_local"
    )


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "label") -> DataFrame:
    """Add ``fold`` in 0..k-1 so each label's rows split over folds as evenly as possible.

    Consecutive hash ranks within a class cycle through the folds, so fold
    sizes per class differ by at most one, and the assignment is the same
    for the same seed and rows whatever their order or partitioning.
    """
    ranked = hash_rank(df, label, seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label value (a handful of numbers) on the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def weight_column(counts: dict[int, int], label: str = "label") -> Column:
    """n / (2 * n_c) for the row's class, as a literal-driven expression."""
    n = sum(counts.values())
    expr = None
    for value, n_c in counts.items():
        w = n / (2.0 * n_c)
        expr = F.when(F.col(label) == F.lit(value), F.lit(w)) if expr is None else expr.when(
            F.col(label) == F.lit(value), F.lit(w)
        )
    return expr.otherwise(F.lit(None).cast("double")) if expr is not None else F.lit(None).cast("double")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight`` = n / (2 * n_c), from the class counts of ``df`` itself."""
    return df.withColumn("weight", weight_column(class_counts(df, label), label))


# --- model specifications ----------------------------------------------------


@dataclass(frozen=True)
class ModelSpec:
    """A named classifier: how to build the estimator and whether it is weighted."""

    name: str
    build: Callable[[int], object]
    balanced: bool = False
    params: dict = field(default_factory=dict)


def logistic_spec(c: float = 1.0, max_iter: int = 100, tol: float = 1e-4) -> ModelSpec:
    """Class-balanced L2 logistic regression with inverse strength C."""
    return ModelSpec(
        "Logistic Regression", lambda n: NewtonLogistic(c, max_iter, tol), True, {"C": c, "max_iter": max_iter, "tol": tol}
    )


def balanced_boosting_spec(trees: int = 500, rate: float = 0.05, depth: int = 6, seed: int = 42) -> ModelSpec:
    """Class-balanced gradient-boosted trees (the role of the categorical booster)."""
    return ModelSpec(
        "CatBoost",
        lambda n: GBTClassifier(
            maxIter=trees, stepSize=rate, maxDepth=depth, seed=seed, weightCol="weight",
            featuresCol="features", labelCol="open",
        ),
        True,
        {"trees": trees, "rate": rate, "depth": depth},
    )


def plain_boosting_spec(trees: int = 100, rate: float = 0.1, depth: int = 5, seed: int = 42) -> ModelSpec:
    """Unweighted gradient-boosted trees (the role of the plain booster)."""
    return ModelSpec(
        "XGBoost",
        lambda n: GBTClassifier(
            maxIter=trees, stepSize=rate, maxDepth=depth, seed=seed, featuresCol="features", labelCol="open"
        ),
        False,
        {"trees": trees, "rate": rate, "depth": depth},
    )


def balanced_forest_spec(trees: int = 200, depth: int = 8, seed: int = 42) -> ModelSpec:
    """Class-balanced random forest: class weights stand in for per-tree undersampling."""
    return ModelSpec(
        "Balanced Random Forest",
        lambda n: RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed, weightCol="weight", featuresCol="features", labelCol="open",
            **KNOWN_NODES,
        ),
        True,
        {"trees": trees, "depth": depth},
    )


def plain_forest_spec(trees: int = 200, depth: int = 12, seed: int = 42) -> ModelSpec:
    """Unweighted random forest, used for impurity importances."""
    return ModelSpec(
        "Random Forest",
        lambda n: RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="open", **KNOWN_NODES
        ),
        False,
        {"trees": trees, "depth": depth},
    )


# --- training and scoring ----------------------------------------------------


def assemble(df: DataFrame, features: list[str], target: str = "open") -> DataFrame:
    """Add a ``features`` vector; null and NaN feature values count as 0."""
    filled = df.withColumns(
        {
            f"_x{i}": F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")), F.lit(0.0))
            for i, c in enumerate(features)
        }
    )
    vec = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol="features")
    out = vec.transform(filled)
    return out.drop(*[f"_x{i}" for i in range(len(features))]).withColumn(
        target, F.col(target).cast("double")
    )


def _weighted(train: DataFrame, spec: ModelSpec) -> tuple[DataFrame, int]:
    counts = class_counts(train, "open")
    n = sum(counts.values())
    if spec.balanced:
        train = train.withColumn("weight", weight_column(counts, "open"))
    return train, n


def gathered(train: DataFrame, rows: int) -> DataFrame:
    """The table in about one partition per core, however many files it came from.

    Tree models run a job for every level of every tree. Each partition is one
    more task in all of these jobs, and most tasks take less time than their start.
    """
    return train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, rows // PARTITION_ROWS))


def fit(train: DataFrame, spec: ModelSpec):
    """Fit ``spec`` on an assembled table (features, open)."""
    weighted, n = _weighted(train, spec)
    return spec.build(n).fit(gathered(weighted, n))


def fit_full(matrix: DataFrame, features: list[str], spec: ModelSpec):
    """Fit ``spec`` on every row of a matrix (checkpointed first, as for the folds)."""
    data = assemble(matrix.select("open", *[F.col(f"`{c}`") for c in features]), features)
    return fit(checkpointed(data.select("features", "open")), spec)


def model_summary(model, features: list[str], spec: ModelSpec, rows: int) -> list[tuple]:
    """(model, parameter, value) rows describing a fitted model."""
    out = [(spec.name, "rows", float(rows))]
    out += [(spec.name, k, float(v)) for k, v in spec.params.items()]
    if hasattr(model, "coefficients"):
        out += [(spec.name, f"coef:{f}", float(v)) for f, v in zip(features, model.coefficients, strict=True)]
        out.append((spec.name, "intercept", float(model.intercept)))
        out.append((spec.name, "iterations", float(model.iterations)))
    if hasattr(model, "featureImportances"):
        out += [(spec.name, f"importance:{f}", float(v)) for f, v in zip(features, model.featureImportances.toArray())]
    if hasattr(model, "getNumTrees"):
        out.append((spec.name, "trees_fitted", float(model.getNumTrees)))
    return out
