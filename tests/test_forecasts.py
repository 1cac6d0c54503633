"""Scores of places outside the training table, sampled release pairs and published tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from placepulse.operators.releases import sampled_pairs, snapshot_diff, status_label
from placepulse.plans import  releases
from placepulse.sources import tables
from placepulse.sources.published import Publication, read_published


def test_sampled_pairs_are_exact_with_repeated_rows(spark):
    # Made-up releases: some ids repeat, vanish, appear or are closed.
    chance = np.random.default_rng(5)
    columns = "id string, operating_status string, names string"
    previous, current = (
        spark.createDataFrame(
            [(None if i == 0 else f"p{i}", str(chance.choice(["open", "closed"])), f"n{k}") for k, i in enumerate(chance.integers(0, 80, 150))],
            columns,
        )
        for _ in range(2)
    )
    every = status_label(snapshot_diff(previous, current))
    total = {r["label"]: r["count"] for r in every.groupBy("label").count().collect()}
    for caps in ({0: 7, 1: 30}, {0: 10**6, 1: 1}, {0: 0, 1: 10**6}):
        rows, counts = sampled_pairs(previous, current, caps)
        got = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        assert got == {v: min(caps[v], n) for v, n in total.items() if caps[v]}
        assert rows.exceptAll(every).count() == 0
        assert {r["label"]: (r["rows_before"], r["rows_after"]) for r in counts.collect()} == {
            v: (n, min(caps[v], n)) for v, n in total.items()
        }


def test_published_tables_are_replaced_together(spark, tmp_path):
    root = str(tmp_path / "shared")
    for size in (3, 5):
        run = Publication(spark, root)
        run.write("a", spark.range(size))
        run.write("b", spark.range(size + 1))
        run.finish()
        assert [read_published(spark, name, root).count() for name in ("a", "b")] == [size, size + 1]
    broken = Publication(spark, root)
    broken.write("a", spark.range(9))
    # The run ends here, before its second table.
    assert read_published(spark, "a", root).count() == 5
    with pytest.raises(KeyError):
        read_published(spark, "c", root)
