"""Runs of repeated words against a version that tries every period."""

from __future__ import annotations

import hashlib
import random

from placepulse.llm import periodic_runs


def runs_by_trial(words, least=24, periods=3):
    found = []
    for period in range(1, len(words) // periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            stretch = words[start : start + length]
            if length >= max(least, periods * period) and not any(
                stretch[shorter:] == stretch[:-shorter] for shorter in range(1, period)
            ):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_trial_of_every_period():
    chance = random.Random(1)
    total = 0
    for _ in range(1500):
        words = [str(chance.randint(0, chance.choice([1, 2, 5, 50]))) for _ in range(chance.randint(0, 140))]
        for _ in range(chance.randint(0, 3) if words else 0):
            start = chance.randrange(len(words))
            period = chance.randint(1, max(1, (len(words) - start) // 3))
            for i in range(start, chance.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        expected = runs_by_trial(words)
        total += len(expected)
        assert periodic_runs.runs_in(words) == expected
    assert total > 200


def test_one_word_repeated_very_often_stays_quick():
    assert periodic_runs.runs_in(["la"] * 200_000) == [(0, 200_000, 1)]


def test_digests_of_odd_rows(spark):
    menu = "home news about " * 9
    rows = [
        (1, f"top {menu}end", 0), (1, f"top {menu}end", 0), (2, None, 0), (3, "", 0), (None, "a " * 30, 0), (4, "a " * 23, 0),
        (5, "x " * 24 + menu, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert periodic_runs.find_runs(docs).count() == len(rows)
    assert tuple(found[1])[1:6] == (1, 1, 27, 3, 9000)
    assert found[1].runs_sha256 == hashlib.sha256(b"1,27,3\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"top home news about end").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    for quiet in (2, 3):
        assert tuple(found[quiet])[1:] == (0, None, None, None, None, nothing, nothing)
    assert found[None].period == 1 and found[4].n_runs == 0
    assert (found[5].n_runs, found[5].start, found[5].exponent_milli) == (2, 0, 24_000)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
