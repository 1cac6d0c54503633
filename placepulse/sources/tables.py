"""Scans of place tables and map releases.

A release table holds one row per place per map release, with a ``release``
text column whose values sort as text, newest last. Some callers keep each
release in its own folder, ``<root>/<release>/theme=places/type=place/``;
both layouts are read here. Only the handful of distinct release names ever
reaches the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE_SUBPATH = os.path.join("theme=places", "type=place")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder; a missing table is an error."""
    return scan_places(spark, table_path(root, name))


def scan_places(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet place table with the schema stored in the file.

    Spark resolves the path against the cluster's default file system and
    raises an ``AnalysisException`` when nothing is there.
    """
    return spark.read.parquet(path)


def scan_release_folder(spark: SparkSession, root: str, release: str) -> DataFrame:
    """Read one release stored as ``<root>/<release>/theme=places/type=place``.

    The Hive-style ``theme`` and ``type`` folders become columns, the release
    name becomes a ``release`` column, and ``source_file`` names the file each
    row came from.
    """
    release_root = os.path.join(root, release)
    return (
        spark.read.option("basePath", release_root)
        .parquet(os.path.join(release_root, PLACE_SUBPATH))
        .withColumn("release", F.lit(release))
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def list_release_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the release folders under ``root``, oldest first.

    The names come from the paths of the place files, read through Spark's
    file listing so that remote object stores work the same as local disks.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select(F.col("path"))
    )
    pattern = r"/([^/]+)/theme=places/type=place/"
    names = (
        files.select(F.regexp_extract("path", pattern, 1).alias("release"))
        .where(F.col("release") != "")
        .distinct()
        .collect()
    )
    return sorted(r["release"] for r in names)


def release_values(releases: DataFrame) -> list[str]:
    """Distinct non-null release names of a release table, oldest first."""
    rows = releases.select("release").where(F.col("release").isNotNull()).distinct().collect()
    return sorted(r["release"] for r in rows)


def newest_release(releases: DataFrame) -> str:
    """Greatest release name by text order; an empty table is an error."""
    names = release_values(releases)
    if not names:
        raise ValueError("the release table holds no release")
    return names[-1]


def latest_two_releases(releases: DataFrame) -> tuple[str, str]:
    """(previous, current): the two greatest release names by text order.

    Fewer than two distinct releases is an error: a comparison of a release
    with itself would label every place open.
    """
    names = release_values(releases)
    if len(names) < 2:
        raise ValueError(f"need at least two releases, found {len(names)}: {names}")
    return names[-2], names[-1]


def in_release(release: str) -> Column:
    """Predicate selecting one release; it reaches the Parquet scan as a pushed filter."""
    return F.col("release") == F.lit(release)


def release_rows(releases: DataFrame, release: str) -> DataFrame:
    """Rows of one release."""
    return releases.where(in_release(release))


def newest_release_rows(releases: DataFrame) -> DataFrame:
    """Rows of the newest release."""
    return release_rows(releases, newest_release(releases))


def scan_latest_releases(releases: DataFrame) -> DataFrame:
    """Rows of the two newest releases tagged ``previous`` or ``current``.

    Repeated rows are kept; rows of older releases are left out. The nested
    columns are carried unchanged.
    """
    previous, current = latest_two_releases(releases)
    return releases.where(F.col("release").isin(previous, current)).withColumn(
        "snapshot",
        F.when(F.col("release") == F.lit(current), F.lit("current")).otherwise(F.lit("previous")),
    )


def scan_latest_release_folders(spark: SparkSession, root: str) -> DataFrame:
    """The two newest releases of a folder layout, tagged like ``scan_latest_releases``."""
    names = list_release_folders(spark, root)
    if len(names) < 2:
        raise ValueError(f"need at least two releases, found {len(names)}: {names}")
    previous, current = names[-2], names[-1]
    prev_df = scan_release_folder(spark, root, previous).withColumn("snapshot", F.lit("previous"))
    curr_df = scan_release_folder(spark, root, current).withColumn("snapshot", F.lit("current"))
    return prev_df.unionByName(curr_df, allowMissingColumns=True)
