"""Record-age features from provenance update times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from placepulse.functions.lists import col_of, flag

# The fixed date against which record ages are measured.
AS_OF = dt.date(2026, 2, 4)

# Age used when no update time of a place can be read.
NO_DATE_AGE = 9999

# year-month-day with a four-digit year and one- or two-digit month and day.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def as_of_lit(as_of: dt.date | str = AS_OF) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def update_date(update_time: Column) -> Column:
    """Calendar date of an update time: the text before the first 'T'; null if unreadable."""
    day = F.substring_index(update_time, "T", 1)
    return F.when(day.rlike(_DATE_TEXT), F.try_to_date(day, "yyyy-M-d"))


def update_ages(sources: Column | str, as_of: dt.date | str = AS_OF) -> Column:
    """Ages in days of every readable update time; unreadable ones are skipped."""
    ref = as_of_lit(as_of)
    ages = F.transform(
        col_of(sources), lambda s: F.datediff(ref, update_date(s.getField("update_time")))
    )
    return F.coalesce(F.array_compact(ages), F.array().cast("array<int>"))


def latest_age(ages: Column) -> Column:
    """Smallest age, 9999 when none."""
    return F.coalesce(F.array_min(ages), F.lit(NO_DATE_AGE))


def oldest_age(ages: Column) -> Column:
    """Greatest age, 9999 when none."""
    return F.coalesce(F.array_max(ages), F.lit(NO_DATE_AGE))


def mean_age(ages: Column) -> Column:
    """Mean age as a double, 9999 when none."""
    total = F.aggregate(ages, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.coalesce(F.try_divide(total.cast("double"), F.size(ages)), F.lit(float(NO_DATE_AGE)))


def clamped_age(latest: Column) -> Column:
    """Latest age held within 0..9999: later-than-reference dates count as 0."""
    return F.least(F.greatest(latest, F.lit(0)), F.lit(NO_DATE_AGE))


def log_age(d: Column) -> Column:
    return F.log1p(d.cast("double"))


def stale_flag(d: Column, days: int) -> Column:
    return flag(d > F.lit(days))


def recency_bucket(d: Column) -> Column:
    """0 up to 90 days, 1 up to 365, 2 up to 730, else 3 (right-closed bands)."""
    return (
        F.when(d <= 90, F.lit(0))
        .when(d <= 365, F.lit(1))
        .when(d <= 730, F.lit(2))
        .otherwise(F.lit(3))
    )
