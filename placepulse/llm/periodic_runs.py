"""Stretches of text that repeat themselves with a period, and texts without the repeats.

Generated menus, looping model output and broken exports say the same words
over and over. A run is a stretch of consecutive words in which words a period
apart are equal, as long as that holds, with at least three periods in it.

Runs are read off a suffix automaton. Its suffix links form a tree in which
the path from a prefix to the root names all endings of that prefix. Each
appended word accesses its path and recolours it with the new position; a
segment that had an older colour says where these endings were seen last. If
that is nearer than half the segment's greatest length, the words repeat with
that distance as their period. The paths are kept as link-cut paths, splay
trees with one colour each, so that a text of n words needs about n log n
steps even if it is one word repeated.

Every part of a run that is two thirds of its least length stands twice in it.
Words outside such repeated parts need no automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows

LEAST_WORDS = 24
LEAST_PERIODS = 3

_WORD = re.compile("[^\x20\x09-\x0d]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_tree_of_prefixes(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of a word sequence: suffix link and greatest length per state, state per prefix.

    State 0 stands for no state, state 1 for the empty text.
    """
    link, length, follow = [0, 0], [0, 0], [{}, {}]
    prefixes = []
    last = 1
    for word in words:
        state = len(link)
        link.append(1)
        length.append(length[last] + 1)
        follow.append({})
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            seen = follow[at][word]
            if length[seen] == length[at] + 1:
                link[state] = seen
            else:
                # The shorter endings now occur at one place more than the longer ones.
                split = len(link)
                link.append(link[seen])
                length.append(length[at] + 1)
                follow.append(follow[seen].copy())
                link[seen] = link[state] = split
                while at and follow[at].get(word) == seen:
                    follow[at][word] = split
                    at = link[at]
        prefixes.append(state)
        last = state
    return link, length, prefixes


class _Paths:
    """Coloured paths of a rooted tree that accesses join and cut.

    Each path is a splay tree ordered by depth. Its root holds the path's
    colour and, as parent, the tree node above the path's top.
    """

    def __init__(self, parent: list[int]):
        self.up = parent
        self.above = [0] * len(parent)
        self.below = [0] * len(parent)
        self.colour = [-1] * len(parent)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while True:
            p = up[x]
            if not p or (above[p] != x and below[p] != x):
                return
            g = up[p]
            if g and (above[g] == p or below[g] == p):
                self.rotate(p if (above[g] == p) == (above[p] == x) else x)
            self.rotate(x)

    def rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if above[p] == x:
            child = above[p] = below[x]
            below[x] = p
        else:
            child = below[p] = above[x]
            above[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g
        self.colour[x] = self.colour[p]
        if g:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x

    def access(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``x`` to the root; returns its old colours with their lowest nodes."""
        old = []
        joined = 0
        while x:
            self.splay(x)
            was = self.colour[x]
            if was >= 0:
                old.append((was, x))
            rest = self.below[x]
            if rest:
                self.colour[rest] = was
            self.below[x] = joined
            joined = x
            x = self.up[x]
        self.colour[joined] = colour
        return old


def runs_of(words: list[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence, found where they end."""
    link, length, prefixes = suffix_tree_of_prefixes(words)
    # The empty text ends everywhere; leave it out of the tree.
    paths = _Paths([0 if above == 1 else above for above in link])
    last = len(words) - 1
    found = []
    for end, state in enumerate(prefixes):
        for seen, lowest in paths.access(state, end):
            period, shared = end - seen, length[lowest]
            if (
                shared >= (LEAST_PERIODS - 1) * period
                and shared + period >= least_words
                and (end == last or words[end + 1] != words[end + 1 - period])
            ):
                found.append((end + 1 - shared - period, shared + period, period))
    return found


def repeated_parts(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches (start, end) covered by parts of ``size`` words that stand more than once."""
    if len(words) <= size:
        return []
    parts, covered = words.astype(np.uint64), 1
    while covered < size:
        # Parts of growing length, each from two shorter ones that may overlap.
        step = min(covered, size - covered)
        parts = (parts[:-step] * _ODD) ^ (parts[step:] + np.uint64(covered))
        parts = (parts ^ (parts >> np.uint64(32))) * _ODD
        covered += step
    order = np.argsort(parts)
    ranked = parts[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return []
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    breaks = np.flatnonzero(np.diff(starts) > size)
    first = starts[np.concatenate([[0], breaks + 1])]
    last = starts[np.concatenate([breaks, [len(starts) - 1]])] + size
    return list(zip(first.tolist(), last.tolist(), strict=True))


def runs_in(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs of a text's words by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    places = dict(zip(words, range(len(words)), strict=True))
    numbers = np.fromiter(map(places.__getitem__, words), dtype=np.int64, count=len(words))
    part = -(-LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS)
    found = []
    for start, end in repeated_parts(numbers, part):
        if end - start >= LEAST_WORDS:
            found += [(start + s, n, p) for s, n, p in runs_of(numbers[start:end].tolist())]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        kept = np.cumsum(dropped)[:-1] == 0
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return " ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs in every document (doc_id, text) and its text without the repeats.

    Returns doc_id, ``runs`` (start word, length and period in words, by start,
    then period) and ``collapsed`` (the remaining words, joined by one space).
    Words are split at white space and compared as they stand. Null, empty and
    short texts have no runs. Every row gives one row, also without a doc_id or
    with a repeated one; other columns are left out.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            words = _WORD.findall(text or "")
            runs = runs_in(words)
            yield doc_id, [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], without_repeats(words, runs)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {kind}, runs array<{RUN}>, collapsed string", run)


def strongest(runs: Column) -> Column:
    """The run with most periods, the first one of several; null without runs."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the remaining text."""
    found = find_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
