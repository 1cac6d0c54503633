"""The whole workflow for both cities, with every result stored under a fixed name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.operators.crossval import TaskModel, default_models
from placepulse.operators.setops import merge_cities
from placepulse.plans import matrices, training
from placepulse.plans.releases import LABELLED, extract_city, releases, truth_of_snapshots
from placepulse.sources import tables
from placepulse.sources.published import Publication, read_published

CITIES = ("nyc", "sf")


def publish_results(spark: SparkSession, root: str, models: list[TaskModel] | None = None) -> DataFrame:
    """Snapshots, truth sets, feature matrix and scores, each made from the stored ones before it.

    Returns each table's name and its rows as read back by that name. The nine
    tables replace those of an earlier run together, once all are written;
    ``published.read_published`` opens them.
    """
    rel = releases(spark, root)
    hand = tables.read_table(spark, root, LABELLED)
    run = Publication(spark)
    truth = []
    for city in CITIES:
        previous, current = (
            run.write(f"{city}_{name}", extract_city(rel, city, release))
            for name, release in zip(("previous", "current"), tables.latest_two_releases(rel), strict=True)
        )
        own = truth_of_snapshots(previous, current, city, hand).table
        truth.append(run.write(f"combined_truth_dataset_{city}", own))
    merged = run.write("combined_truth_dataset_all", merge_cities(truth))
    matrix = matrices.features_v3(merged, None, carry=["source_dataset", "category_primary"])
    matrix = run.write("processed_all_v3", training.with_row_key(matrices.one_hot_columns(matrix, 3, keep_category=True)))
    run.write("scores_all_v3", training.cross_validate(matrix, 3, models or default_models()))
    run.finish()
    counts = [(name, read_published(spark, name).count()) for name in run.paths]
    return spark.createDataFrame(counts, "table_name string, rows long")
