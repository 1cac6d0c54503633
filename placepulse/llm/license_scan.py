"""License notices in text, by an exact set-similarity join of text blocks and templates.

A block is at most as many consecutive words as a template has, across line breaks.
It matches when it holds a given share of the template's distinct words. Words
are ordered by how often the corpus has them, rarest first. To reach the share,
a text must hold one of the first few words of a template in this order, so
only such texts are compared; a block is built only where enough words of the
template follow closely enough. Sister notices differ by a word or a number:
these telling words must be in the block, and those of other notices end it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm import spans

# Words are ASCII letters and digits and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that name a license wherever they stand, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, opening words and telling words of common notices.
NOTICES = (
    ("mit", "released under the MIT license", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("apache-2.0", "licensed under the Apache License, Version 2.0", "apache"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "gnu 2"),
    ("lgpl", "licensed under the GNU Lesser General Public License", "lesser"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3", "affero"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "cc nc"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "cc sa"),
    ("cc0", "released into the public domain under CC0 1.0 Universal", "cc0"),
)
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    """A notice as sets of lower-case words."""

    label: str
    length: int
    words: frozenset[str]
    telling: frozenset[str]
    foreign: frozenset[str]


def templates_of(notices: Iterable[tuple[str, str, str]]) -> list[Template]:
    """Split notices as documents are; telling words of the others that a notice lacks are foreign to it."""
    split = [(label, *(re.findall("[0-9a-z\x80-\U0010ffff]+", t.lower()) for t in texts)) for label, *texts in notices]
    every = frozenset(word for *_, telling in split for word in telling)
    return [
        Template(label, len(words), frozenset(words), frozenset(telling), every - frozenset(words))
        for label, words, telling in split
    ]


def words_of(lowered: Column) -> Column:
    """The words of a lower-case text in order."""
    return F.array_remove(F.split(lowered, f"{GAP}+"), "")


def word_counts(docs: DataFrame, words: list[str], text_column: str = "text") -> dict[str, int]:
    """How many documents of the whole corpus hold each of a few given words."""
    wanted = F.array(*[F.lit(w) for w in words])
    lowered = F.lower(spans.whole_text(text_column))
    held = docs.select(F.explode(F.array_intersect(words_of(lowered), wanted)).alias("word"))
    rows = held.groupBy("word").count().collect()
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in rows}


def find_phrases(text: Column, lowered: Column) -> dict[str, Column]:
    """Places of ``PHRASES``: their number, first and last word index, and labels.

    The pattern of a phrase runs only over texts that have all its words.
    """
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        pattern = rf"(?i)(?<!{WORD}){f'{GAP}+'.join(own)}(?!{WORD})"
        found = F.when(reduce(and_, [F.contains(lowered, F.lit(w)) for w in own]), text.rlike(pattern))
        gaps = F.split(text, pattern, -1)
        count = F.when(found, F.size(gaps) - 1).otherwise(F.lit(0))
        counts.append(count.cast("long"))
        firsts.append(F.when(found, F.regexp_count(gaps[0], F.lit(f"{WORD}+"))).cast("long"))
        after = F.regexp_count(F.element_at(gaps, -1), F.lit(f"{WORD}+")) + len(own)
        lasts.append(F.when(found, F.col("n_words") - after).cast("long"))
        labels.append(F.when(found, F.lit(label)))
    return {
        "n_base": sum(counts[1:], counts[0]),
        "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts),
        "base_labels": F.array_sort(F.array_compact(F.array(*labels))),
    }


def words_needed(words: int, share: float) -> int:
    """The fewest of a template's distinct words that reach ``share``."""
    return math.ceil(share * words - 1e-9)


def template_table(templates: list[Template], counts: dict[str, int], share: float) -> Column:
    """The templates as an array of structs, each with its words in corpus order, rarest first."""

    def texts(words: Iterable[str]) -> Column:
        return F.array(*[F.lit(w) for w in words]).cast("array<string>")

    rows = []
    for t in templates:
        ordered = sorted(t.words, key=lambda w: (counts[w], w))
        need = words_needed(len(ordered), share)
        rows.append(
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.length).alias("length"),
                F.lit(need).alias("need"),
                texts(ordered).alias("words"),
                texts(ordered[: len(ordered) - need + 1]).alias("prefix"),
                texts(sorted(t.telling)).alias("telling"),
                texts(sorted(t.foreign)).alias("foreign"),
            )
        )
    return F.array(*rows)


def possible_templates(lowered: Column, table: Column) -> Column:
    """Templates of which a text has all telling words and one of the rarest, also inside longer words."""
    return F.filter(
        table,
        lambda t: F.forall(t["telling"], lambda w: F.contains(lowered, w))
        & F.exists(t["prefix"], lambda w: F.contains(lowered, w)),
    )


def greatest_containment(words: Column, template: Column) -> Column:
    """The greatest share of a template that a block of a text's words holds; null if no block matches."""
    places = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    known = F.filter(
        places,
        lambda p: F.array_contains(template["words"], p["word"]) | F.array_contains(template["foreign"], p["word"]),
    )

    def before_foreign(block: Column) -> Column:
        at = F.filter(F.transform(template["foreign"], lambda w: F.array_position(block, w)), lambda p: p > 0)
        return F.slice(block, 1, F.coalesce(F.array_min(at).cast("int") - 1, F.size(block)))

    def share_of(block: Column) -> Column:
        shared = F.size(F.array_intersect(template["words"], block))
        told = F.size(F.array_except(template["telling"], block)) == 0
        return F.when((shared >= template["need"]) & told, shared / F.size(template["words"]).cast("double"))

    def best(known: Column) -> Column:
        def from_place(place: Column, i: Column) -> Column:
            end = place["at"] + template["length"]
            following = F.filter(F.slice(known, i + 1, template["length"]), lambda p: p["at"] < end)
            # With too few words in reach no block is built.
            enough = F.get(known, i + template["need"] - 1)["at"] < end
            block = spans.bind(F.transform(following, lambda p: p["word"]), before_foreign)
            return F.when(enough, spans.bind(block, share_of))

        return F.array_max(F.transform(known, from_place))

    return F.when(F.arrays_overlap(template["prefix"], words), spans.bind(known, best))


def match_templates(words: Column, possible: Column) -> Column:
    """(share, label) of every template that some block of the words matches."""
    held = F.transform(
        possible, lambda t: F.struct(greatest_containment(words, t).alias("share"), t["label"].alias("label"))
    )
    return F.filter(held, lambda m: m["share"].isNotNull())


def find_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str, str], ...] = NOTICES,
    share: float = CONTAINMENT,
    text_column: str = "text",
) -> DataFrame:
    """Add the license labels of every text.

    Adds ``n_words``, ``n_base`` (places of license phrases), ``first_word``
    and ``last_word`` (their smallest and greatest start), ``base_labels``,
    ``labels`` (also those of notices found), both sorted arrays, and
    ``score``: 1 for a phrase, else the greatest share of a notice that a block
    holds, else 0. Null and empty texts have no words and no labels; repeated
    rows are searched each; other columns are kept unless named as one of these.
    """
    templates = templates_of(notices)
    counts = word_counts(docs, sorted(frozenset[str]().union(*[t.words for t in templates])), text_column)
    text, lowered = spans.whole_text(text_column), F.col("_lowered")
    found = docs.withColumn("_lowered", F.lower(text))
    found = found.withColumns(
        {
            "n_words": F.regexp_count(text, F.lit(f"{WORD}++")).cast("long"),
            "_possible": possible_templates(lowered, template_table(templates, counts, share)),
        }
    )
    found = found.withColumns(find_phrases(text, lowered))
    matches = spans.bind(words_of(lowered), lambda words: match_templates(words, F.col("_possible")))
    found = found.withColumn("_matches", F.when(F.size("_possible") > 0, matches))
    shares = F.array_max(F.transform("_matches", lambda m: m["share"]))
    return found.withColumns(
        {
            "labels": F.array_sort(
                F.array_union(
                    "base_labels",
                    F.coalesce(F.transform("_matches", lambda m: m["label"]), F.array().cast("array<string>")),
                )
            ),
            "score": F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce(shares, F.lit(0.0))),
        }
    ).drop("_lowered", "_possible", "_matches")
