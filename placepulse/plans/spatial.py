"""Queries joining places to geometry, geocoder answers and visitor activity.

Places sit at their bbox centre (release rows) or at the best geocoder
answer for their address (labelled rows). Activity near a place comes from
a grid equi-join (see ``operators.spatial``), so no query here builds a
cross product or a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.functions.lists import list_len
from placepulse.operators import features as feat
from placepulse.operators import spatial
from placepulse.operators.releases import attach_geometry as attach_release_geometry
from placepulse.operators.releases import fetch_by_ids as semi_join_ids
from placepulse.plans.labels import labelled
from placepulse.plans.releases import newest_rows
from placepulse.sources import tables
from placepulse.sources.sinks import stage_table

ACTIVITY = "activity_points"
GAZETTEER = "gazetteer_hits"


def activity(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, ACTIVITY)


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, GAZETTEER)


def newest_centres(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest release placed at their bbox centre."""
    return spatial.with_centre(newest_rows(spark, root))


def grid_cells(spark: SparkSession, root: str, pad: float = spatial.CELL_PAD) -> DataFrame:
    return spatial.grid_cells(newest_centres(spark, root), pad)


def proximity_join(spark: SparkSession, root: str, radius: float = spatial.RADIUS) -> DataFrame:
    return spatial.proximity_join(newest_centres(spark, root), activity(spark, root), radius)


def activity_per_place(spark: SparkSession, root: str, radius: float = spatial.RADIUS) -> DataFrame:
    return spatial.activity_per_place(newest_centres(spark, root), activity(spark, root), radius)


def activity_features(spark: SparkSession, root: str, radius: float = spatial.RADIUS) -> DataFrame:
    """Activity, source count, score and ghost flag per distinct id of the newest release."""
    places = newest_centres(spark, root)
    intensity = spatial.activity_per_place(places, activity(spark, root), radius)
    sources = places.groupBy("id").agg(F.max(list_len("sources")).cast("int").alias("source_count"))
    rows = intensity.join(sources, "id", "inner")
    return feat.activity_scores(rows).select(
        "id", "mobility_intensity", "source_count", "mobility_score", "is_ghost_candidate"
    )


def fetch_by_ids(spark: SparkSession, root: str) -> DataFrame:
    return semi_join_ids(newest_rows(spark, root), labelled(spark, root))


def attach_geometry(spark: SparkSession, root: str) -> DataFrame:
    hand = labelled(spark, root).select("id", "label")
    return attach_release_geometry(hand, newest_rows(spark, root)).select("id", "label", "geometry")


def located_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with their address query and best geocoder coordinates."""
    rows = feat.address_query(feat.prepare_places(labelled(spark, root)))
    return spatial.geocode_places(rows, gazetteer(spark, root))


def geocode_places(spark: SparkSession, root: str) -> DataFrame:
    return located_labels(spark, root).select("id", "query", "lon", "lat")


def enrich_activity(spark: SparkSession, root: str, radius: float = spatial.RADIUS) -> DataFrame:
    """Geocode labelled places, add nearby activity and the activity scores, and write the table.

    Coordinates and the query text are dropped once activity is attached.
    """
    located = located_labels(spark, root)
    with_activity = spatial.activity_near_rows(located, activity(spark, root), radius)
    scored = feat.activity_scores(with_activity.withColumn("source_count", list_len("sources")))
    enriched = scored.drop("lon", "lat", "query")
    stored = stage_table(spark, enriched, "enriched-activity")
    return stored.select("id", "mobility_intensity", "source_count", "mobility_score", "is_ghost_candidate")

