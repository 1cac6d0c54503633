"""Row-level feature blocks.

Every block adds columns to the whole table with built-in expressions and
no shuffle. The blocks read the typed columns that ``prepare_places``
produces once per table, so JSON text is parsed a single time however many
features use it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse.functions import contacts, recency
from placepulse.functions.lists import any_element, flag, has_items, list_len, missing_to_null
from placepulse.sources import decode

LIST_COLUMNS = ["websites", "socials", "phones", "emails"]
# Datasets whose records count as coming from the Microsoft map source.
MSFT_DATASETS = ["microsoft", "msft"]


def prepare_places(df: DataFrame) -> DataFrame:
    """Decode the nested or JSON-text place columns of a table once.

    Lists become ``array<string>`` (bad text gives []), sources and
    addresses typed arrays, and ``categories`` yields ``category_primary``.
    A numeric ``emails`` column is a stored count; it becomes
    ``emails_count`` and ``emails`` becomes an empty list. Other columns
    pass through.
    """
    replaced = {}
    for prefix in ("", "base_"):
        for name in LIST_COLUMNS:
            c = prefix + name
            if c not in df.columns:
                continue
            if isinstance(df.schema[c].dataType, T.NumericType):
                replaced[c] = F.array().cast(decode.STRING_LIST).alias(c)
            else:
                replaced[c] = decode.string_list(df, c).alias(c)
        if prefix + "sources" in df.columns:
            replaced[prefix + "sources"] = decode.source_list(df, prefix + "sources").alias(prefix + "sources")
        if prefix + "addresses" in df.columns:
            replaced[prefix + "addresses"] = decode.address_list(df, prefix + "addresses").alias(
                prefix + "addresses"
            )
    cols = [replaced.get(c, F.col(c)) for c in df.columns]
    if "emails" in df.columns:
        if isinstance(df.schema["emails"].dataType, T.NumericType):
            cols.append(contacts.email_count(F.col("emails").cast("double")).alias("emails_count"))
        else:
            cols.append(list_len(replaced["emails"]).alias("emails_count"))
    if "categories" in df.columns:
        cols.append(decode.category_primary(df, "categories").alias("category_primary"))
    return df.select(*cols)


def source_features(df: DataFrame) -> DataFrame:
    """num_sources, source_list, source_has_msft and is_cross_verified."""
    src = F.col("sources")
    datasets = F.transform(src, lambda s: F.coalesce(F.lower(s.getField("dataset")), F.lit("")))
    return df.withColumns(
        {
            "num_sources": list_len(src),
            "source_list": F.coalesce(datasets, F.array().cast("array<string>")),
            "source_has_msft": any_element(
                src, lambda s: F.lower(s.getField("dataset")).isin(*MSFT_DATASETS)
            ),
            "is_cross_verified": flag(list_len(src) > 1),
        }
    )


def source_recency(df: DataFrame, as_of: dt.date | str = recency.AS_OF) -> DataFrame:
    """Days since the newest, oldest and average source update; 9999 when none reads."""
    ages = recency.update_ages(F.col("sources"), as_of)
    staged = df.withColumn("_ages", ages)
    return staged.withColumns(
        {
            "days_since_latest_update": recency.latest_age(F.col("_ages")),
            "days_since_oldest_update": recency.oldest_age(F.col("_ages")),
            "avg_days_since_update": recency.mean_age(F.col("_ages")),
        }
    ).drop("_ages")


def digital_presence(df: DataFrame) -> DataFrame:
    """has_website, has_social, has_phone and len_socials."""
    return df.withColumns(
        {
            "has_website": has_items("websites"),
            "has_social": has_items("socials"),
            "has_phone": has_items("phones"),
            "len_socials": list_len("socials"),
        }
    )


def social_platforms(df: DataFrame) -> DataFrame:
    """has_facebook and has_instagram from the social links, case ignored."""
    return df.withColumns(
        {
            "has_facebook": contacts.mentions("socials", "facebook.com"),
            "has_instagram": contacts.mentions("socials", "instagram.com"),
        }
    )


def contact_depth(df: DataFrame) -> DataFrame:
    """contact_depth = websites + socials + emails (phones excluded)."""
    count = F.col("emails_count") if "emails_count" in df.columns else list_len("emails")
    return df.withColumn("contact_depth", contacts.contact_depth("websites", "socials", count))


def website_conflict(df: DataFrame) -> DataFrame:
    """has_conflicting_websites: more than one distinct website after reduction."""
    return df.withColumn("has_conflicting_websites", contacts.has_conflicting_websites("websites"))


def brand_flag(df: DataFrame, version: int = 3) -> DataFrame:
    """is_brand by the rule of a feature version.

    Text brands use the text rules (version 3 strips white space first);
    native brand structs count as a brand whenever they are not null.
    """
    dtype = df.schema["brand"].dataType
    if isinstance(dtype, T.StringType):
        value = contacts.brand_flag_text(F.col("brand"), strip=version >= 3)
    else:
        value = flag(F.col("brand").isNotNull())
    return df.withColumn("is_brand", value)


def primary_category(df: DataFrame) -> DataFrame:
    """cat_is_unknown from the decoded category_primary."""
    return df.withColumn("cat_is_unknown", flag(F.col("category_primary") == F.lit("unknown")))


def category_simple(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """category_simple: the category when it is in the vocabulary, else ``other``."""
    cat = F.col("category_primary")
    inside = cat.isin(*vocabulary) if vocabulary else F.lit(False)
    return df.withColumn(
        "category_simple", F.when(F.coalesce(inside, F.lit(False)), cat).otherwise(F.lit("other"))
    )


def impute_confidence(df: DataFrame) -> DataFrame:
    """base_confidence, confidence_v3 and confidence_v1 with missing values filled.

    NaN counts as missing. Version 3 fills a missing current value with the
    filled base value; versions 1 and 2 fill it with 0.
    """
    base = F.coalesce(missing_to_null(F.col("base_confidence").cast("double")), F.lit(0.0))
    current = missing_to_null(F.col("confidence").cast("double"))
    return df.withColumns(
        {
            "base_confidence": base,
            "confidence_v3": F.coalesce(current, base),
            "confidence_v1": F.coalesce(current, F.lit(0.0)),
        }
    )


def delta_features(df: DataFrame, confidence: str = "confidence_v3") -> DataFrame:
    """Contact-count changes between the base and current observation.

    ``confidence`` names the imputed current confidence the delta uses; the
    table must already carry ``impute_confidence``'s columns.
    """
    deltas = {
        "delta_num_websites": list_len("websites") - list_len("base_websites"),
        "delta_num_socials": list_len("socials") - list_len("base_socials"),
        "delta_num_phones": list_len("phones") - list_len("base_phones"),
    }
    staged = df.withColumns(deltas)
    w, s, p = (F.col(c) for c in deltas)
    return staged.withColumns(
        {
            "delta_confidence": F.col(confidence) - F.col("base_confidence"),
            "has_lost_website": flag(w < 0),
            "has_gained_website": flag(w > 0),
            "has_lost_social": flag(s < 0),
            "has_gained_social": flag(s > 0),
            "has_lost_phone": flag(p < 0),
            "has_gained_phone": flag(p > 0),
            "delta_total_contact": w + s + p,
            "has_any_loss": flag((w < 0) | (s < 0) | (p < 0)),
        }
    )


def interaction_features(df: DataFrame) -> DataFrame:
    """Recency-times-loss terms and change rates per day of average age."""
    latest = F.col("days_since_latest_update").cast("double")
    per_day = F.col("avg_days_since_update") + F.lit(1.0)
    return df.withColumns(
        {
            "recency_x_loss": latest * F.col("has_any_loss"),
            "recency_x_social_loss": latest * F.col("has_lost_social"),
            "zombie_score": F.try_divide(F.col("num_sources").cast("double"), per_day),
            "decay_velocity": F.try_divide(F.col("delta_total_contact").cast("double"), per_day),
            "confidence_momentum": F.try_divide(F.col("delta_confidence"), per_day),
        }
    )


def digital_congruence(df: DataFrame) -> DataFrame:
    """digital_congruence: the first website's name appears in a social link."""
    return df.withColumn("digital_congruence", contacts.digital_congruence("websites", "socials"))


def staleness_features(df: DataFrame) -> DataFrame:
    """Log age, stale flags and recency bucket of the clamped newest age."""
    d = recency.clamped_age(F.col("days_since_latest_update"))
    staged = df.withColumn("_d", d)
    dd = F.col("_d")
    return staged.withColumns(
        {
            "log_days_since_update": recency.log_age(dd),
            "is_stale_6mo": recency.stale_flag(dd, 180),
            "is_stale_1yr": recency.stale_flag(dd, 365),
            "is_stale_2yr": recency.stale_flag(dd, 730),
            "recency_bucket": recency.recency_bucket(dd),
        }
    ).drop("_d")


def brand_staleness(df: DataFrame) -> DataFrame:
    """Stale chains and stale independent places as separate terms."""
    return df.withColumns(
        {
            "brand_x_stale": F.col("is_brand") * F.col("is_stale_1yr"),
            "nonbrand_stale_risk": (F.lit(1) - F.col("is_brand")) * F.col("is_stale_6mo"),
        }
    )


def address_query(df: DataFrame) -> DataFrame:
    """query: first address's freeform, locality and country joined by ', '.

    Null parts are skipped; the query is null when there is no first
    address or all three parts are null.
    """
    first = F.try_element_at(F.col("addresses"), F.lit(1))
    parts = [first.getField(p) for p in ("freeform", "locality", "country")]
    any_part = parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    return df.withColumn(
        "query", F.when(first.isNotNull() & any_part, F.concat_ws(", ", *parts))
    )


def activity_scores(df: DataFrame) -> DataFrame:
    """mobility_score and is_ghost_candidate from intensity and source_count."""
    intensity = F.col("mobility_intensity").cast("double")
    return df.withColumns(
        {
            "mobility_score": intensity / (F.col("source_count") + F.lit(1)).cast("double"),
            "is_ghost_candidate": flag((F.col("source_count") > 2) & (intensity <= F.lit(0.1))),
        }
    )
