"""Spatial work: grid cells, geocoding by stored answers, proximity joins.

The proximity join is a grid equi-join, not a theta join: points are keyed
by the cells of side ``radius`` in the 3 x 3 block around their own, each
place by the cell that holds it, and the exact planar distance test
runs only on pairs that share a cell key. Nothing is a nested-loop or cross
join, and adaptive execution can split a dense cell on either side of the
inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.geo import bbox_centre_lat, bbox_centre_lon, round_half_even

# Default search radius, in plain degrees (no earth model).
RADIUS = 0.0005
# Padding of a grid cell's bounds, in degrees.
CELL_PAD = 0.01

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def with_centre(df: DataFrame, bbox: str = "bbox") -> DataFrame:
    """Add lon, lat at the bbox centre."""
    return df.withColumns({"lon": bbox_centre_lon(bbox), "lat": bbox_centre_lat(bbox)})


def grid_cells(df: DataFrame, pad: float = CELL_PAD) -> DataFrame:
    """Group points (lon, lat) into 0.1-degree cells with padded bounds.

    Cells round lon and lat to one decimal with halves to even.
    """
    located = df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return located.groupBy(
        round_half_even(F.col("lon"), 10.0).alias("cell_lon"),
        round_half_even(F.col("lat"), 10.0).alias("cell_lat"),
    ).agg(
        F.count(F.lit(1)).alias("places"),
        (F.min("lon") - F.lit(pad)).alias("xmin"),
        (F.min("lat") - F.lit(pad)).alias("ymin"),
        (F.max("lon") + F.lit(pad)).alias("xmax"),
        (F.max("lat") + F.lit(pad)).alias("ymax"),
    )


def _cell(x, radius: float):
    return F.floor(x / F.lit(radius)).cast("bigint")


def near_pairs(places: DataFrame, points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Inner pairs of place rows and points with planar distance <= radius.

    ``places`` needs lon, lat and any carried columns; ``points`` needs
    point_id, lon, lat and mobility_intensity. Points are copied to the
    neighbouring cells; each true pair survives in exactly one copy because
    the place sits in exactly one cell.
    """
    neighbours = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS]
    )
    located = places.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    keyed = located.withColumns({"_cx": _cell(F.col("lon"), radius), "_cy": _cell(F.col("lat"), radius)})
    copies = points.withColumn("_n", F.explode(neighbours)).select(
        "point_id",
        F.col("lon").alias("_plon"),
        F.col("lat").alias("_plat"),
        "mobility_intensity",
        (_cell(F.col("lon"), radius) + F.col("_n.dx")).alias("_cx"),
        (_cell(F.col("lat"), radius) + F.col("_n.dy")).alias("_cy"),
    )
    joined = keyed.join(copies, ["_cx", "_cy"], "inner")
    dx = F.col("lon") - F.col("_plon")
    dy = F.col("lat") - F.col("_plat")
    return joined.where(F.sqrt(dx * dx + dy * dy) <= F.lit(radius)).drop("_cx", "_cy", "_plon", "_plat")


def proximity_join(places: DataFrame, points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Left proximity join: every place row with each point near it, or once with nulls.

    ``places`` holds id, lon, lat. Pairs stay rows throughout, so a location
    with very many points can be split among tasks; a place row without any
    point near it gives one row with null point_id and mobility_intensity.
    """
    rows = places.select("id", "lon", "lat")
    columns = ["id", "point_id", "mobility_intensity"]
    busy = near_pairs(rows.select("lon", "lat").distinct(), points, radius).select("lon", "lat").distinct()
    alone = rows.join(busy, ["lon", "lat"], "left_anti").select("id")
    return near_pairs(rows, points, radius).select(columns).unionByName(alone, allowMissingColumns=True)


def activity_per_place(places: DataFrame, points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Sum of mobility_intensity of distinct points near any row of each id; 0 when none."""
    pairs = near_pairs(places.select("id", "lon", "lat"), points, radius)
    per_id = (
        pairs.select("id", "point_id", "mobility_intensity")
        .distinct()
        .groupBy("id")
        .agg(F.sum("mobility_intensity").cast("bigint").alias("_sum"))
    )
    ids = places.select("id").distinct()
    return ids.join(per_id, "id", "left").select(
        "id", F.coalesce("_sum", F.lit(0).cast("bigint")).alias("mobility_intensity")
    )


def best_hits(gazetteer: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One (query, lon, lat) per query: the hit with the smallest rank.

    With ``wanted`` (a table with a query column) the gazetteer is first cut
    to the queries asked for, so the aggregation touches only useful rows.
    """
    hits = gazetteer
    if wanted is not None:
        asked = wanted.select("query").where(F.col("query").isNotNull()).distinct()
        hits = hits.join(asked, "query", "left_semi")
    return hits.groupBy("query").agg(
        F.min_by(F.struct("lon", "lat"), F.col("rank")).alias("_best")
    ).select("query", F.col("_best.lon").alias("lon"), F.col("_best.lat").alias("lat"))


def geocode_places(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add lon, lat from the best stored geocoder answer for each row's query.

    Exact text match; null when the query is null or nothing matches.
    """
    return df.join(best_hits(gazetteer, df), "query", "left")


def activity_near_rows(df: DataFrame, points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Add mobility_intensity: sum over distinct points near each row's (lon, lat).

    Rows without coordinates, or with no point near, get 0. Sums are keyed
    by (id, lon, lat), which is all a row's matches depend on.
    """
    located = df.select("id", "lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    pairs = near_pairs(located, points, radius)
    sums = (
        pairs.select("id", "lon", "lat", "point_id", "mobility_intensity")
        .distinct()
        .groupBy("id", "lon", "lat")
        .agg(F.sum("mobility_intensity").cast("bigint").alias("_sum"))
    )
    joined = df.join(sums, ["id", "lon", "lat"], "left")
    return joined.withColumn(
        "mobility_intensity", F.coalesce(F.col("_sum"), F.lit(0).cast("bigint"))
    ).drop("_sum")
