"""The streamed row features equal the batch ones on the same release files."""

from __future__ import annotations

import os
import tempfile
import time

from placepulse.plans import releases
from placepulse.streaming.release_features import row_features, stream_release_features, streamed_row_features


def test_stream_matches_batch(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    batch = releases.releases(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "landing")
    batch.repartition(3).write.parquet(source)
    query = stream_release_features(
        spark, source, batch.schema, os.path.join(work, "out"), os.path.join(work, "chk")
    )
    query.awaitTermination(300)
    streamed = spark.read.parquet(os.path.join(work, "out"))
    expected = row_features(batch)
    assert streamed.count() == expected.count()
    assert expected.exceptAll(streamed.select(*expected.columns)).count() == 0


def test_stopped_stream_resumes_without_losing_or_repeating_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    batch = releases.releases(spark, root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, out, progress = (os.path.join(work, name) for name in ("landing", "out", "progress"))

    def stream():
        return stream_release_features(spark, source, batch.schema, out, progress, files_per_batch=1)

    batch.where("release < '2026'").repartition(4).write.parquet(source)
    first = stream()
    # Stopped as soon as one of the four files is done.
    while first.isActive and not os.path.exists(os.path.join(progress, "commits", "0")):
        time.sleep(0.05)
    first.stop()
    # More files land while nothing runs.
    batch.where("release >= '2026'").repartition(2).write.mode("append").parquet(source)
    for _ in range(2):
        stream().awaitTermination(300)
    streamed, expected = spark.read.parquet(out), row_features(batch)
    assert streamed.count() == batch.count()
    assert expected.exceptAll(streamed.select(*expected.columns)).count() == 0


def test_streamed_table_matches_batch(spark, sf0001):
    streamed, expected = streamed_row_features(spark, sf0001), row_features(releases.releases(spark, sf0001))
    assert streamed.columns == expected.columns and streamed.count() == expected.count()
    assert expected.exceptAll(streamed).count() == 0
