"""Column expressions that find and replace pattern matches with their places in a text.

Places are code points from 0, the end exclusive. Everything runs as built-in
expressions on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
# Appending to an array copies it. Long arrays are built from blocks of this
# many elements, so that a text with very many matches takes no quadratic time.
BLOCK = 256


def whole_text(column: str = "text") -> Column:
    """The text, empty where null."""
    return F.coalesce(F.col(column), F.lit(""))


def no_spans() -> Column:
    return F.array().cast(SPANS)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks_of(elements: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; ``elements`` must be bound."""
    last = F.greatest(F.floor((F.size(elements) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(elements, i * BLOCK + 1, BLOCK))


def find_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern as (kind, start, end, value) structs.

    What stands between the matches gives their places, so each text is
    searched twice, and only where it has a match at all.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value")
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value")
        )
        # The last gap has no match after it.
        found = F.when(part["value"].isNull(), state["found"]).otherwise(F.array_append(state["found"], span))
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(state["at"].alias("at"), no_spans().alias("found")),
            add,
            lambda s: F.struct(s["at"].alias("at"), F.array_append(state["found"], s["found"]).alias("found")),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    found = F.flatten(F.aggregate(bind(parts, blocks_of), none, add_block)["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(no_spans())


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas in their order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, ties in the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans``, which are by start and do not overlap, that overlap none of ``others``.

    Each block of spans is compared only with the others in its stretch of text.
    """

    def keep(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["end"]
        near = F.filter(others, lambda o: (o["start"] < last) & (first < o["end"]))
        return bind(
            near,
            lambda some: F.filter(
                block, lambda s: ~F.exists(some, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
            ),
        )

    return F.flatten(F.transform(bind(spans, blocks_of), keep))


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[KIND]``; overlapping spans become one mark."""

    def write_block(state: Column, block: Column) -> Column:
        """Add the text from ``state.at`` to the end of the block's spans as one piece."""
        origin = state["at"]
        length = F.array_max(F.transform(block, lambda s: s["end"])) - origin

        def write(part: Column) -> Column:
            def add(now: Column, span: Column) -> Column:
                between = F.substring(part, now["at"] - origin + 1, span["start"] - now["at"])
                out = F.concat(now["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.struct(
                    F.greatest(now["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= now["at"], out).otherwise(now["out"]).alias("out"),
                )

            return F.aggregate(
                block,
                F.struct(origin.alias("at"), F.lit("").alias("out")),
                add,
                lambda now: F.struct(
                    now["at"].alias("at"), F.array_append(state["out"], now["out"]).alias("out")
                ),
            )

        return bind(F.substring(text, origin + 1, length), write)

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    written = F.aggregate(
        bind(ordered, blocks_of),
        none,
        write_block,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) == 0, text).otherwise(written)
