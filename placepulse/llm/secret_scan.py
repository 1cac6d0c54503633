"""Secrets in text: known credential forms, and random-looking strings by their entropy.

Strings of credential characters are measured with a sliding window: character
counts are updated as the window moves by one, and with them the window's
Shannon entropy. A string whose best window is above the threshold of its
character class is reported unless the allow-list explains it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm import spans

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
LEAST_ASSIGNED = 6

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet and the entropy, in bits per character, that makes them suspect."""

    pattern: str
    alphabet: str
    threshold: float


# Twenty random characters have about 3.4 bits each over 16 signs and 4.1
# bits over 64; words and identifiers over the same signs stay well below.
HEX_CLASS = CharacterClass(r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 2.9)
BASE64_CLASS = CharacterClass(
    r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
    3.75,
)
ONE_CASE_CLASS = CharacterClass(
    r"^(?=.*[0-9].*[0-9])(?:[a-z0-9]+|[A-Z0-9]+)$", "abcdefghijklmnopqrstuvwxyz0123456789", 3.65
)
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}+"

# Strings that look random but are none: example keys, placeholders, UUIDs,
# counting sequences, and paths of words and short numbers.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)(.)\1{5}",
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"(?i)0123456789|abcdefghij",
    r"^/?(?:(?:[A-Za-z]?[a-z_-]+|[A-Z_-]+|[0-9]{1,4})(?:/|$)){3,}+$",
)


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The greatest entropy of any ``window`` neighbouring characters, in bits per character.

    Characters outside ``alphabet`` are not counted. The sum of c * log2(c)
    over the counts changes by two terms as the window moves, so no window is
    counted anew.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def count_of(counts: Column, sign: Column) -> Column:
        return F.coalesce(F.get(counts, sign - 1), F.lit(0))

    def move(state: Column, step: Column) -> Column:
        came, left = step["came"], step["left"]
        more, less = count_of(state["counts"], came), count_of(state["counts"], left)
        counts = F.transform(
            state["counts"],
            lambda c, i: c + (i + 1 == came).cast("int") - (i + 1 == left).cast("int"),
        )
        change = weight(more + 1) - weight(more) + weight(less - 1) - weight(less)
        total = state["total"] + F.when(came == left, F.lit(0.0)).otherwise(change)
        least = F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(float("inf")).alias("least"),
    )
    # Each character's place in the alphabet, beside that of the one that leaves the window.
    signs = F.transform(F.split(value, ""), lambda sign: F.instr(F.lit(alphabet), sign))
    gone = F.concat(F.array_repeat(F.lit(0), window), F.slice(signs, 1, F.greatest(F.size(signs) - window, F.lit(0))))
    full = F.concat(F.array_repeat(F.lit(False), window - 1), F.array_repeat(F.lit(True), F.size(signs) - window + 1))
    steps = F.arrays_zip(signs.alias("came"), gone.alias("left"), full.alias("full"))
    return F.aggregate(steps, start, move, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def looks_random(value: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate is above its class's threshold and not on the allow-list."""
    explained = F.lit(False)
    for pattern in allowed:
        explained = explained | value.rlike(pattern)
    hexadecimal, other = HEX_CLASS, BASE64_CLASS
    random = F.when(
        value.rlike(hexadecimal.pattern),
        window_entropy(F.lower(value), hexadecimal.alphabet) >= hexadecimal.threshold,
    )
    random = random.when(
        value.rlike(ONE_CASE_CLASS.pattern),
        window_entropy(F.lower(value), ONE_CASE_CLASS.alphabet) >= ONE_CASE_CLASS.threshold,
    ).when(value.rlike(other.pattern), window_entropy(value, other.alphabet) >= other.threshold)
    return F.when(explained, F.lit(False)).otherwise(F.coalesce(random, F.lit(False)))


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``base_secrets`` and ``secrets``, arrays of (kind, start, end, value), to every row.

    ``base_secrets`` holds assigned passwords and tokens, cloud access keys
    and long hex strings; ``secrets`` adds strings found by entropy alone that
    overlap none of those. Both are by start. Null and empty texts have none;
    repeated rows are searched each; all other columns are kept, but earlier
    columns of the two names are replaced.
    """
    text = spans.whole_text(text_column)
    assigned = F.filter(
        spans.find_spans(text, ASSIGNED, "assign"),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= LEAST_ASSIGNED,
    )
    base = F.concat(assigned, spans.find_spans(text, ACCESS_KEY, "access"), spans.find_spans(text, HEX, "hex"))
    found = docs.withColumn("base_secrets", spans.by_start(base, KINDS))
    known = F.col("base_secrets")
    extra = F.filter(
        spans.apart_from(spans.find_spans(text, CANDIDATE, "entropy"), known),
        lambda s: looks_random(s["value"], allowed),
    )
    return found.withColumn("secrets", spans.by_start(F.concat(known, extra), KINDS))


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every secret in the text by ``[KIND]``; columns and rows stay as they are.

    A null text stays null.
    """
    # In a structure, columns with the names of the results are safe.
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("_document"), text_column), text_column)
    clean = spans.replace_spans(F.col(text_column), F.col("secrets"))
    return found.select(*[(clean if c == text_column else F.col("_document")[c]).alias(c) for c in docs.columns])
