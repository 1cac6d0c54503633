"""Contact-detail features: presence, platforms, website conflicts and congruence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placepulse.functions.lists import any_element, col_of, flag, list_len

# Scheme and host prefixes dropped before websites are compared; each is
# removed wherever it occurs, in this order, and only in lower case.
URL_PREFIXES = ["http://", "https://", "www."]

# Text of a brand value that means "no brand".
EMPTY_BRAND_TEXT = ["", "null", "[]"]

_OUTER_SPACE = r"^\s+|\s+$"
_OUTER_SLASH = r"^/+|/+$"


def strip_prefixes(c: Column) -> Column:
    """Remove every occurrence of each URL prefix."""
    for prefix in URL_PREFIXES:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def strip_space(c: Column) -> Column:
    """Remove outer white space (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def website_key(url: Column) -> Column:
    """A website reduced for comparison: prefixes, outer space and outer '/' removed."""
    return F.regexp_replace(strip_space(strip_prefixes(url)), _OUTER_SLASH, "")


def has_conflicting_websites(websites: Column | str) -> Column:
    """1 when more than one distinct reduced website remains."""
    keys = F.transform(F.filter(col_of(websites), lambda u: u.isNotNull()), website_key)
    return flag(F.size(F.array_distinct(keys)) > 1)


def mentions(socials: Column | str, needle: str) -> Column:
    """1 when some social link, lower-cased, contains ``needle``."""
    return any_element(socials, lambda s: F.lower(s).contains(F.lit(needle)))


def website_token(websites: Column | str) -> Column:
    """Name part of the first website: prefixes removed, cut at '/' then '.', lower-cased."""
    first = F.try_element_at(col_of(websites), F.lit(1))
    stripped = strip_prefixes(first)
    return F.lower(F.substring_index(F.substring_index(stripped, "/", 1), ".", 1))


def digital_congruence(websites: Column | str, socials: Column | str) -> Column:
    """1 when a social link contains the first website's name; 0 without both lists.

    An empty name matches any social link.
    """
    token = website_token(websites)
    matched = F.exists(
        col_of(socials), lambda s: s.isNotNull() & F.lower(s).contains(token)
    )
    usable = (list_len(websites) > 0) & (list_len(socials) > 0) & token.isNotNull()
    return flag(usable & matched)


def brand_flag_text(brand: Column | str, strip: bool) -> Column:
    """is_brand from brand text: 0 for null or empty-brand text, else 1.

    ``strip`` removes outer white space before the test (the third-version
    rule), so padded ``" null "`` is no brand; without it that text counts.
    """
    b = col_of(brand)
    text = strip_space(b) if strip else b
    return F.when(b.isNull() | text.isin(*EMPTY_BRAND_TEXT), F.lit(0)).otherwise(F.lit(1))


def email_count(value: Column) -> Column:
    """A stored email count truncated toward zero; null stays null."""
    return F.when(~F.isnan(value), value).try_cast("int")


def contact_depth(websites: Column | str, socials: Column | str, emails_count: Column) -> Column:
    """Websites + socials + emails; phones are not counted."""
    return list_len(websites) + list_len(socials) + F.coalesce(emails_count, F.lit(0))
