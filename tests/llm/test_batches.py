"""Rows in and out of Python tasks."""

from __future__ import annotations

import tracemalloc

from placepulse.llm.batches import map_rows


def test_long_texts_come_a_few_megabytes_at_a_time(spark):
    def most_held(rows):
        tracemalloc.start()
        count = sum(len(text) == 4000 for (text,) in rows)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield count, most

    texts = spark.range(0, 10_000, 1, 1).selectExpr("repeat('x', 4000) as text")
    count, most = map_rows(texts, "count long, most long", most_held).first()
    assert count == 10_000
    assert most < 20_000_000
