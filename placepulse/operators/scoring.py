"""A model fitted on labelled places, stored, and applied to places it never saw.

Scoring new places takes more than the classifier: the category vocabulary,
the closed share per category and the recency component come from the training
rows too. A ``PlaceModel`` holds all of them, so that a new release is scored
by the same rules as the rows that the model learnt from.
"""

from __future__ import annotations

import copy
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.operators.crossval import TRAINING_ROWS, feature_values
from placepulse.sources.sinks import write_table


@dataclass(frozen=True)
class PlaceModel:
    """A fitted classifier with its feature columns and the state of the fitted features.

    ``state`` is whatever the feature builder fitted besides the closed shares
    (small values only); ``shares`` is a table with one row per category.
    """

    features: list[str]
    classifier: object
    state: dict
    shares: DataFrame


def fit_in_task(matrix: DataFrame, features: list[str], model: object) -> object:
    """Fit a classifier in one task, on at most ``TRAINING_ROWS`` labelled rows drawn by a hash."""
    spark = matrix.sparkSession
    columns = [F.col(f"`{c}`") for c in features]
    drawn = matrix.select("open", *columns).orderBy(F.xxhash64("open", *columns)).limit(TRAINING_ROWS).toPandas()
    if drawn["open"].nunique() < 2:
        raise ValueError("the training table needs open and closed places")
    known = spark.sparkContext.broadcast(drawn)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            y = known.value["open"].to_numpy(dtype=np.int64)
            fitted = copy.deepcopy(model).fit(feature_values(known.value, features), y)
            yield pd.DataFrame({"fitted": [pickle.dumps(fitted)]})

    return pickle.loads(bytes(spark.range(1).mapInPandas(fit, "fitted binary").first()["fitted"]))


def save_model(model: PlaceModel, path: str) -> None:
    """Store a model as two tables in a new folder."""
    spark = model.shares.sparkSession
    content = pickle.dumps((model.features, model.classifier, model.state))
    write_table(model.shares, os.path.join(path, "shares"))
    write_table(spark.createDataFrame([(content,)], "model binary").coalesce(1), os.path.join(path, "model"))


def load_model(spark: SparkSession, path: str) -> PlaceModel:
    """Read a model stored by ``save_model``; the folder must come from a trusted place."""
    content = bytes(spark.read.parquet(os.path.join(path, "model")).first()["model"])
    features, classifier, state = pickle.loads(content)
    return PlaceModel(features, classifier, state, spark.read.parquet(os.path.join(path, "shares")))


def open_probability(rows: DataFrame, model: PlaceModel) -> DataFrame:
    """id, p_open and prediction of every row of a feature table."""
    classifier, features = rows.sparkSession.sparkContext.broadcast(model.classifier), model.features

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = classifier.value.predict(feature_values(batch, features))
            yield pd.DataFrame({"id": batch["id"], "p_open": chance})

    scored = rows.select("id", *[F.col(f"`{c}`") for c in features]).mapInPandas(score, "id string, p_open double")
    return scored.withColumn("prediction", predicted_open(F.col("p_open")))


def predicted_open(chance: Column) -> Column:
    return (chance > 0.5).cast("int")
