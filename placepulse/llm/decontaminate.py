"""Benchmark decontamination: find test questions and answers inside training texts.

The benchmark goes into one Aho-Corasick automaton. Every window of 13 words
holds one whole block of 7 when a text is cut into blocks of 7, so the blocks
are enough: they take a small part of the memory that all windows would, and
the words around each block found tell whether a window is complete. Each
document is split into lower-case words once and scanned once; every hit is a
range of words, which maps back to a span of the original text. A benchmark
too large for the memory of a task is scanned for in several passes, whose
hits are put together.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows
from placepulse.sources.sinks import stage_table

WINDOW_WORDS = 13
# Share of a document's words that benchmark windows must cover: one in twenty.
LEAST_COVER = 20
# Benchmark text that one automaton holds, about; more takes further passes.
PASS_BYTES = 16 << 20

# Letters A-Z in lower case; every other ASCII character that is neither a
# letter nor a digit separates words; bytes of other characters stay.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

SCHEMA = (
    "n_words long, n_hit long, items array<string>, contaminated boolean, "
    "spans array<struct<start:int,end:int>>"
)
# What a document carries from one pass to the next: where runs of hit words begin and end.
EARLIER = "edges array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class Benchmark:
    """Automaton over the words of some items, as (item id, text) pairs.

    Items of ``size`` words or more are found by their blocks, shorter ones
    as a whole. Each distinct word has a number, written as two characters of
    separate ranges: few ways lead on from any state, and no match can begin
    in the middle of a word.
    """

    def __init__(self, items: Iterable[tuple[str, str]], size: int):
        self.size, self.block = size, (size + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.ids: list[str] = []
        places: dict[str, list[int]] = {}
        short: dict[str, set[str]] = {}
        # All long items one after the other, with 0 (no word) between them.
        gap = array("i", [0] * size)
        words, owners = array("i", gap), array("i", gap)
        for item, text in items:
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if len(own) < size:
                if own:
                    short.setdefault(symbols_of(own), set()).add(item)
                continue
            for start in range(0, len(own) - self.block + 1, self.block):
                key = symbols_of(own[start : start + self.block])
                places.setdefault(key, []).append(len(words) + start)
            words.extend(own)
            owners.extend([len(self.ids)] * len(own))
            words.extend(gap)
            owners.extend(gap)
            self.ids.append(item)
        self.words, self.owners = np.array(words), np.array(owners)
        self.automaton = ahocorasick.Automaton()
        for key in places.keys() | short.keys():
            at = np.array(places.get(key, []), dtype=np.int64)
            self.automaton.add_word(key, (len(key) // 2, at, tuple(short.get(key, ()))))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """A flag for each word inside a window, and the ids of the items found."""
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        items: set[str] = set()
        if not words or not self.numbers:
            return hit[:-1] > 0, items
        own = [self.numbers.get(w, 0) for w in words]
        # Words that no item has are -1, so that they never equal a gap.
        reach = self.size - self.block
        padded = np.pad(np.array(own), reach)
        padded[padded == 0] = -1
        around = np.arange(-reach, self.size)
        for last, (count, places, short) in self.automaton.iter(symbols_of(own)):
            start = last // 2 + 1 - count
            if short:
                hit[start] += 1
                hit[start + count] -= 1
                items.update(short)
            if len(places):
                same = self.words[places[:, None] + around] == padded[start : start + len(around)]
                before = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
                after = np.cumprod(same[:, reach + self.block :], axis=1).sum(axis=1)
                whole = before + self.block + after >= self.size
                np.add.at(hit, start - before[whole], 1)
                np.add.at(hit, start + self.block + after[whole], -1)
                items.update(self.ids[i] for i in np.unique(self.owners[places[whole]]))
        return np.cumsum(hit)[:-1] > 0, items


def symbols_of(numbers: list[int]) -> str:
    """Two characters for each word number."""
    return "".join([chr(n & 255) + chr(256 + (n >> 8)) for n in numbers])


@functools.lru_cache(maxsize=1)
def benchmark_of(items: tuple[tuple[str, str], ...], size: int) -> Benchmark:
    return Benchmark(items, size)


def edges_of(hit: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of hit words, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))


def original_spans(text: str, edges: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the original text that runs of words cover."""
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2)]


def scan_pass(found: DataFrame, items: DataFrame, window_words: int, last: bool) -> DataFrame:
    """Scan texts for some benchmark items; ``found`` has an id, a text and the columns of ``EARLIER``.

    Returns the same columns, or after the last pass the id and those of ``SCHEMA``.
    """
    shared = found.sparkSession.sparkContext.broadcast(tuple((r.id, r.text) for r in items.collect()))

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        known = benchmark_of(shared.value, window_words)
        for key, text, edges, earlier in rows:
            words = words_of(text)
            hit, own = known.scan(words)
            for start, end in zip(edges[::2], edges[1::2], strict=True):
                hit[start:end] = True
            every, runs = sorted(own.union(earlier)), edges_of(hit)
            if not last:
                yield key, text, runs.tolist(), every
                continue
            n_hit = int(hit.sum())
            spans = original_spans(text, runs) if n_hit else []
            yield key, len(words), n_hit, every, 0 < len(words) <= LEAST_COVER * n_hit, spans

    name, kind = found.columns[0], found.schema[0].dataType.simpleString()
    return map_rows(found, f"`{name}` {kind}, " + (SCHEMA if last else f"text string, {EARLIER}"), scan)


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Score every document by how much of it stands in benchmark items.

    ``benchmark`` has ``item_id`` and ``text``; items with a null id or
    without words are never found, and rows that share an id count as one
    item. Returns the id column, ``n_words``, ``n_hit`` (words inside any
    window), ``items`` (sorted ids of the items found), ``contaminated`` (at
    least one word in twenty is hit) and ``spans`` in the original text.
    Null and empty texts have no words and are clean; repeated rows are each
    scored; other columns are left out. The documents are read once for
    every ``pass_bytes`` of benchmark text.
    """
    known = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").dropna()
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // pass_bytes))
    found = docs.select(
        id_column,
        F.col(text_column).alias("text"),
        F.array().cast("array<int>").alias("edges"),
        F.array().cast("array<string>").alias("items"),
    )
    for number in range(passes):
        own = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        last = number == passes - 1
        found = scan_pass(found, own, window_words, last)
        if not last:
            found = stage_table(docs.sparkSession, found, "benchmark-hits")
    return found
