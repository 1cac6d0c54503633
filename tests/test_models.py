"""Laws of fold assignment, class weights and out-of-fold scoring.

The matrices here are made up for the tests: one feature carries a planted
signal, the other is noise.
"""

from __future__ import annotations

import os
import random
import threading
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from placepulse.operators import models
from placepulse.plans import labels, matrices, training


def planted(spark, n: int = 400, seed: int = 7, shuffle: bool = False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rng.random() < 0.65 else 0
        signal = (1.0 if label else -1.0) + rng.gauss(0, 0.8)
        rows.append([f"r{i}", signal, rng.gauss(0, 1), label])
    if shuffle:
        labels = [r[3] for r in rows]
        rng.shuffle(labels)
        for r, lab in zip(rows, labels):
            r[3] = lab
    return spark.createDataFrame([tuple(r) for r in rows], "id string, x1 double, x2 double, open int")


def test_folds_are_balanced_per_class_and_repeatable(spark):
    df = planted(spark)
    folds = models.stratified_folds(df, 5, 42, "open")
    counts = folds.groupBy("open", "fold").count().collect()
    per_class = {}
    for r in counts:
        per_class.setdefault(r["open"], []).append(r["count"])
    for sizes in per_class.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = models.stratified_folds(df.repartition(3), 5, 42, "open")
    a = {r["id"]: r["fold"] for r in folds.collect()}
    b = {r["id"]: r["fold"] for r in again.collect()}
    assert a == b


def test_fold_assignment_is_not_input_order(spark):
    df = planted(spark)
    folds = {r["id"]: r["fold"] for r in models.stratified_folds(df, 5, 42, "open").collect()}
    first = [folds[f"r{i}"] for i in range(20)]
    assert len(set(first)) > 1


def test_balanced_weights_sum_to_rows(spark):
    df = planted(spark)
    w = models.balanced_weights(df, "open")
    total = w.agg(F.sum("weight")).first()[0]
    assert total == pytest.approx(df.count())
    rare = w.where(F.col("open") == 0).first()["weight"]
    common = w.where(F.col("open") == 1).first()["weight"]
    assert rare > common


def keyed(df):
    return df.withColumns({"row_key": F.monotonically_increasing_id(), "category_primary": F.lit("shop")})


FEATURES = {"all": ["x1", "x2"]}


def test_fit_report_describes_the_model(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = training.fit_report(spark, root, models.logistic_spec(), 3)
    params = {r["parameter"]: r["value"] for r in report.collect()}
    assert params["rows"] > 0 and "intercept" in params and "iterations" in params
    assert any(p.startswith("coef:cat_") for p in params)


def test_fits_take_one_partition_per_core(spark):
    seen = []

    class Counting:
        def fit(self, train):
            seen.append((train.rdd.getNumPartitions(), train.count()))

    many = planted(spark, 300).repartition(50)
    models.fit_full(many, ["x1", "x2"], models.ModelSpec("counting", lambda n: Counting(), True))
    assert seen == [(min(50, spark.sparkContext.defaultParallelism), 300)]


def test_size_choice_prefers_the_smallest_best():
    assert training.choose_size([(10, 0.66), (15, 0.68), (20, 0.68), (25, 0.67)]) == 15


def test_selected_matrix_keeps_top_features_or_all(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0, 1)], "id string, f1 double, f2 double, f3 double, open int")
    ranking = ["f2", "f1", "f3"]
    cut = training.select_features_from(df, ranking, [(1, 0.6), (2, 0.7), (3, 0.65)])
    assert cut.columns == ["id", "f2", "f1", "open"]
    whole = training.select_features_from(df, ranking, [(1, 0.6), (2, 0.6), (3, 0.7)])
    assert whole.columns == ["id", "f2", "f1", "f3", "open"]


def test_importances_rank_every_feature(spark):
    df = keyed(planted(spark))
    ranked = training.importance_rows(df)
    assert [(r[0], r[2]) for r in ranked] == [("x1", 1), ("x2", 2)]


class Met(Exception):
    """All expected callers ran at the same time."""


def meeting(count: int):
    """A stand-in that ends with ``Met`` once ``count`` callers are in it together."""
    together = threading.Barrier(count, timeout=60)

    def meet(*_):
        together.wait()
        raise Met

    return meet


def test_forests_keep_the_node_of_every_row(spark):
    """Rows need not go down every tree again at each level, and the trees stay the same."""
    rows = spark.range(0, 400, 1, 2).selectExpr(
        "double(id % 7) as a", "double(id % 11) as b", "double(id % 7 > 3 or id % 11 = 5) as open"
    )
    data = models.assemble(rows, ["a", "b"]).withColumn("weight", F.lit(1.0))
    for spec in (models.plain_forest_spec(trees=5, depth=4), models.balanced_forest_spec(trees=5, depth=4)):
        forest = spec.build(400)
        assert forest.getCacheNodeIds()
        again = forest.copy().setCacheNodeIds(False)
        assert forest.fit(data).toDebugString.split("\n")[1:] == again.fit(data).toDebugString.split("\n")[1:]
