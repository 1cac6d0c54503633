"""List lengths and 0/1 flags that are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def list_len(c: Column | str) -> Column:
    """Number of elements, null elements included; 0 for a null list."""
    return F.coalesce(F.size(col_of(c)), F.lit(0))


def flag(condition: Column) -> Column:
    """0/1 integer of a condition, 0 when the condition is null."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def has_items(c: Column | str) -> Column:
    """1 when the list has at least one element (a null element counts)."""
    return flag(list_len(c) > 0)


def any_element(c: Column | str, predicate) -> Column:
    """1 when some non-null element satisfies ``predicate``; 0 otherwise."""
    return flag(F.exists(col_of(c), lambda x: x.isNotNull() & predicate(x)))


def missing_to_null(c: Column | str) -> Column:
    """NaN becomes null, so both count as a missing number."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)
