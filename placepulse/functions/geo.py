"""Bounding boxes, city boxes and planar distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City boxes as (xmin, ymin, xmax, ymax) in degrees of longitude and latitude.
CITY_BOXES = {
    "nyc": (-74.2591, 40.4774, -73.7003, 40.9176),
    "sf": (-122.52, 37.70, -122.35, 37.84),
}


def city_box(city: str) -> tuple[float, float, float, float]:
    """The box of a named city; an unknown name is an error."""
    try:
        return CITY_BOXES[city]
    except KeyError:
        raise ValueError(f"unknown city {city!r}; known: {sorted(CITY_BOXES)}") from None


def bbox_inside(box: tuple[float, float, float, float], bbox: str = "bbox") -> Column:
    """True when the bbox lies wholly inside ``box``, edges included.

    Written on the four nested fields, so the predicate reaches the Parquet
    scan as pushed filters; a null field is not inside.
    """
    xmin, ymin, xmax, ymax = box
    b = F.col(bbox)
    return (
        (b.getField("xmin") >= F.lit(xmin))
        & (b.getField("ymin") >= F.lit(ymin))
        & (b.getField("xmax") <= F.lit(xmax))
        & (b.getField("ymax") <= F.lit(ymax))
    )


def bbox_centre_lon(bbox: str = "bbox") -> Column:
    b = F.col(bbox)
    return (b.getField("xmin") + b.getField("xmax")) / F.lit(2.0)


def bbox_centre_lat(bbox: str = "bbox") -> Column:
    b = F.col(bbox)
    return (b.getField("ymin") + b.getField("ymax")) / F.lit(2.0)


def round_half_even(x: Column, scale: float) -> Column:
    """``x`` rounded to a multiple of ``1 / scale``, halves to even."""
    return F.rint(x * F.lit(scale)) / F.lit(scale)
