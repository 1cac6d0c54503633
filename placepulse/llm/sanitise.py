"""Personal data in text, and the words that would still give it away.

Emails, addresses of machines, card and phone numbers are found by form.
Taking those out is not enough when a name or a nickname next to them keeps
turning up with the same email: the corpus itself tells how much a term
reveals. For a term t and a protected value e, the point-wise mutual
information log(N * n(t, e) / (n(t) * n(e))) is compared with log(N / n(e)),
all that could be learned about e; a term whose share is above the disclosure
threshold is removed, or generalised, wherever it shares a document with e.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.llm import spans
from placepulse.sources.sinks import stage_table

KINDS = ("email", "ip", "card", "phone", "term")
# A match starts where its run of characters does, or where the last match
# ended; the possessive runs keep long texts without white space linear.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
# 13 to 19 digits, each after at most one space or hyphen, and no digit more.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

WORD = r"[\p{L}\p{N}]"
# Words on either side of a protected value that may reveal it.
NEAR_WORDS = 4
NEAR_CHARACTERS = 100
# A term counts as revealing a value from this many different texts on, so
# that copies of one text do not make every word in it suspicious.
LEAST_TEXTS = 3
DISCLOSURE = 0.8


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = (F.length(digits) - place) % 2 == 1
        return total + F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Emails, IPv4 addresses, card and phone numbers, by kind in this order, then by start."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    ips = F.filter(spans.find_spans(text, IP, "ip"), lambda s: s["value"].rlike(IP_PARTS))
    cards = F.filter(spans.find_spans(text, CARD, "card"), lambda s: passes_luhn(digits(s)))
    phones = F.filter(
        spans.find_spans(text, PHONE, "phone"), lambda s: F.length(digits(s)).between(9, 15)
    )
    return F.concat(spans.find_spans(text, EMAIL, "email"), ips, cards, phones)


def mentions_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document and protected value in it: id, value, content, near.

    ``near`` holds the distinct lower-case words next to the value's places,
    ``content`` is a hash of the whole text.
    """
    text = spans.whole_text(text_column)

    def words(part: Column) -> Column:
        return F.regexp_extract_all(F.lower(part), F.lit(f"{WORD}+"), F.lit(0))

    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR_CHARACTERS, F.lit(0))
        before = words(F.substring(text, first + 1, span["start"] - first))
        after = words(F.substring(text, span["end"] + 1, F.lit(NEAR_CHARACTERS)))
        near = F.concat(F.slice(F.reverse(before), 1, NEAR_WORDS), F.slice(after, 1, NEAR_WORDS))
        return F.struct(F.lower(span["value"]).alias("value"), near.alias("near"))

    personal = docs.select(F.col(id_column).alias("id"), text_column, personal_spans(text).alias("personal"))
    places = personal.select(
        "id", F.xxhash64(text_column).alias("content"), F.explode(F.transform("personal", around)).alias("at")
    )
    return places.groupBy("id", "at.value").agg(
        F.min("content").alias("content"), F.array_distinct(F.flatten(F.collect_set("at.near"))).alias("near")
    )


def revealing_terms(
    docs: DataFrame,
    mentions: DataFrame,
    text_column: str = "text",
    disclosure: float = DISCLOSURE,
    least_texts: int = LEAST_TEXTS,
) -> DataFrame:
    """Terms that reveal a protected value: value, term, share.

    ``share`` is the part of the value's information that the term gives,
    from the numbers of documents in the whole corpus that hold either or
    both. A term next to a value in fewer than ``least_texts`` different
    texts is left out.
    """
    spark = docs.sparkSession
    total = docs.count()
    pairs = (
        mentions.select("value", "content", F.explode("near").alias("term"))
        .groupBy("value", "term", "content")
        .count()
        .groupBy("value", "term")
        .agg(F.count("*").alias("texts"), F.sum("count").alias("n_both"))
        .where(F.col("texts") >= least_texts)
    )
    # Written first, so that Spark knows its size when it plans the joins.
    pairs = stage_table(spark, pairs, "term-pairs")
    with_value = mentions.groupBy("value").agg(F.count("*").alias("n_value"))
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(spans.whole_text(text_column)), F.lit(f"{WORD}+"), F.lit(0))
    )
    # Counted before any join, so that each task passes on a word only once.
    with_term = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    learned = F.ln(F.lit(total) * F.col("n_both") / (F.col("n_term") * F.col("n_value")))
    # A value that stands in every document has nothing left to be learned.
    share = F.try_divide(learned, F.ln(F.lit(total) / F.col("n_value")))
    return (
        pairs.join(with_value, "value")
        .join(with_term, "term")
        .select("value", "term", share.alias("share"))
        .where(F.col("share") >= disclosure)
    )


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    disclosure: float = DISCLOSURE,
    least_texts: int = LEAST_TEXTS,
) -> DataFrame:
    """Add ``personal`` and ``disclosing``, arrays of (kind, start, end, value), to every row.

    ``personal`` holds emails, IPv4 addresses, card and phone numbers by kind
    and start; ``disclosing`` the places of terms that reveal one of the
    document's own values. Null and empty texts have none. Rows that repeat an
    id share their terms; rows without an id get no terms. Other columns are
    kept; earlier columns of the two names are replaced.
    """
    spark = docs.sparkSession
    mentions = stage_table(spark, mentions_of(docs, id_column, text_column), "mentions")
    terms = revealing_terms(docs, mentions, text_column, disclosure, least_texts)
    of_document = (
        mentions.join(terms, "value")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_set("term").alias("_terms"))
    )
    of_document = stage_table(spark, of_document, "document-terms")
    text = spans.whole_text(text_column)
    pattern = F.concat(
        F.lit(f"(?i)(?<!{WORD})(?:"), F.array_join(F.array_sort("_terms"), "|"), F.lit(f")(?!{WORD})")
    )
    found = docs.join(of_document, F.col(id_column) == F.col("_id"), "left")
    found = found.withColumn("personal", personal_spans(text))
    places = spans.apart_from(spans.find_spans(text, pattern, "term"), F.col("personal"))
    found = found.withColumn(
        "disclosing", F.when(F.col("_terms").isNull(), spans.no_spans()).otherwise(places)
    )
    return found.drop("_id", "_terms")


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace personal data and the terms that reveal it by ``[KIND]``; columns stay as they are."""
    found = find_personal_data(docs, id_column, text_column)
    clean = spans.replace_spans(F.col(text_column), F.concat("personal", "disclosing"))
    return found.withColumn(text_column, clean).select(*docs.columns)
