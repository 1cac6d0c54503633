"""Apply the per-row feature blocks to release files as they land in a folder.

New Parquet files of a release folder are read as a stream, decoded and
given the stateless row features (sources, recency, presence, platforms,
website conflict, congruence, staleness, brand terms). No state is kept, so
each micro-batch is a pure projection; the checkpoint folder lets a restarted
query resume from the last committed file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from placepulse.functions.recency import AS_OF
from placepulse.operators import features as feat
from placepulse.session import new_table_path
from placepulse.sources.tables import table_path

# Output columns of the streamed feature table.
ROW_FEATURES = [
    "id", "release", "num_sources", "source_has_msft", "is_cross_verified",
    "days_since_latest_update", "days_since_oldest_update", "avg_days_since_update",
    "has_website", "has_social", "has_phone", "len_socials", "has_facebook", "has_instagram",
    "has_conflicting_websites", "digital_congruence", "log_days_since_update",
    "is_stale_6mo", "is_stale_1yr", "is_stale_2yr", "recency_bucket", "is_brand",
    "brand_x_stale", "nonbrand_stale_risk",
]


def row_features(rows: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The stateless per-row features of release rows (batch or streaming)."""
    out = feat.prepare_places(rows)
    out = feat.source_recency(feat.source_features(out), as_of)
    out = feat.social_platforms(feat.digital_presence(out))
    out = feat.digital_congruence(feat.website_conflict(out))
    out = feat.brand_staleness(feat.brand_flag(feat.staleness_features(out), 3))
    return out.select(*ROW_FEATURES)


def stream_release_features(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream from Parquet release files in ``source`` to a Parquet ``sink``.

    ``schema`` is the release schema (a file stream needs it up front).
    With ``available_now`` the query processes what is present and stops.
    """
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = (
        row_features(rows)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_row_features(spark: SparkSession, root: str) -> DataFrame:
    """Row features of every release row, with the release table read as a stream of files."""
    source = table_path(root, "place_releases")
    sink, progress = new_table_path(spark, "streamed-features"), new_table_path(spark, "stream-progress")
    schema = spark.read.parquet(source).schema
    # A stream reads a table that is a single file only if the path is a pattern.
    pattern = table_path(root, "place_release[s]")
    stream_release_features(spark, pattern, schema, sink, progress).awaitTermination()
    return spark.read.parquet(sink).select(*ROW_FEATURES)
