"""Stacking labelled tables and de-duplicating truth sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse.operators.features import prepare_places

# Columns of the unpaired table that have no place in the paired schema.
UNPAIRED_ONLY = ["geometry", "bbox", "type", "version"]


def union_labelled(hand: DataFrame | None, sampled: DataFrame) -> DataFrame:
    """UNION ALL by name, hand-labelled rows first; ``hand`` is optional.

    ``_hand_first`` records the precedence (0 for hand rows, 1 for sampled
    rows) for a later de-duplication, since row order is not kept by Spark.
    """
    ranked = sampled.withColumn("_hand_first", F.lit(1))
    if hand is None:
        return ranked
    return hand.withColumn("_hand_first", F.lit(0)).unionByName(ranked, allowMissingColumns=True)


def union_unpaired(paired: DataFrame, unpaired: DataFrame | None) -> DataFrame:
    """Decode both tables and stack the unpaired rows under the paired ones.

    Unpaired rows: ``open`` becomes ``label`` when there is no label, the
    geometry, bbox, type and version columns are dropped, and every base_
    column is null. No de-duplication. ``origin`` tells the two apart.
    """
    left = prepare_places(paired).withColumn("origin", F.lit("paired"))
    if unpaired is None:
        return left
    right = unpaired
    if "label" not in right.columns and "open" in right.columns:
        right = right.withColumnRenamed("open", "label")
    right = right.drop(*[c for c in UNPAIRED_ONLY if c in right.columns])
    right = prepare_places(right).withColumn("origin", F.lit("unpaired"))
    for name in left.columns:
        if name.startswith("base_") and name not in right.columns:
            right = right.withColumn(name, F.lit(None).cast(left.schema[name].dataType))
    for name in right.columns:
        if name not in left.columns:
            left = left.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    for name in left.columns:
        if name not in right.columns:
            right = right.withColumn(name, F.lit(None).cast(left.schema[name].dataType))
        elif left.schema[name].dataType != right.schema[name].dataType:
            target = left.schema[name].dataType
            if isinstance(target, T.StringType) or isinstance(right.schema[name].dataType, T.StringType):
                left = left.withColumn(name, F.col(name).cast("string"))
                right = right.withColumn(name, F.col(name).cast("string"))
            else:
                right = right.withColumn(name, F.col(name).cast(target))
    return left.unionByName(right)


def merge_cities(truth_sets: list[DataFrame]) -> DataFrame:
    """Concatenate truth sets in order and keep one row per id.

    An earlier city beats a later one; within a city a hand-labelled row
    beats a release row. The survivor is chosen by ``min_by`` over the
    precedence, an aggregate that combines map-side, so one id holding a
    large share of the rows never lands whole in a single task.
    """
    stacked = None
    for position, truth in enumerate(truth_sets):
        ranked = truth.withColumn("_city_rank", F.lit(position))
        if "_hand_first" not in ranked.columns:
            ranked = ranked.withColumn(
                "_hand_first", F.when(F.col("source_dataset") == F.lit("season2"), 0).otherwise(1)
            )
        stacked = ranked if stacked is None else stacked.unionByName(ranked, allowMissingColumns=True)
    if stacked is None:
        raise ValueError("merge_cities needs at least one truth set")
    payload = [c for c in stacked.columns if c not in ("id", "_city_rank", "_hand_first")]
    merged = stacked.groupBy("id").agg(
        F.min_by(
            F.struct(*[F.col(c) for c in payload]),
            F.struct(F.col("_city_rank"), F.col("_hand_first")),
        ).alias("_row")
    )
    return merged.select("id", *[F.col("_row").getField(c).alias(c) for c in payload])


def concat_truth_sets(truth_sets: list[DataFrame]) -> DataFrame:
    """The concatenation merge_cities de-duplicates, with the precedence columns dropped."""
    stacked = None
    for truth in truth_sets:
        stacked = truth if stacked is None else stacked.unionByName(truth, allowMissingColumns=True)
    return stacked.drop("_hand_first")
