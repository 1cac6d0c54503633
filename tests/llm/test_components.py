"""Connected components: names of groups, and how much all rounds together store."""

from __future__ import annotations

import random

from placepulse.llm import components


def test_settled_edges_are_not_read_again(spark, monkeypatch):
    chance = random.Random(5)
    path = [(i, i + 1) for i in range(2000)]
    star = [(5000, 5000 + i) for i in range(1, 1000)]
    crowd = [(chance.randrange(7000, 7500), chance.randrange(7000, 7500)) for _ in range(5000)] + [(7000, i) for i in range(7001, 7500)]
    edges = path + star + crowd + [(b, a) for a, b in star] + [(9000, 9000), (-3, 9001)]
    chance.shuffle(edges)
    rows, write = [], components.stage_table

    def counted(*given):
        table = write(*given)
        rows.append(table.count())
        return table

    monkeypatch.setattr(components, "stage_table", counted)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(2001)} | {i: 5000 for i in range(5000, 6000)} | {i: 7000 for i in range(7000, 7500)}
    assert {r["id"]: r["component"] for r in found.collect()} == expected | {-3: -3, 9001: -3}
    distinct = len({frozenset(e) for e in edges if e[0] != e[1]})
    assert sum(rows) < 1.5 * distinct + 4 * len(expected)


def test_no_edges_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
