"""Profiles of place tables and feature matrices.

Every profile is a single aggregation pass (partial aggregation on the map
side, one small final stage); the per-feature reshaping happens on the tiny
aggregated row, never on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placepulse.functions.lists import missing_to_null


def _q(name: str) -> str:
    return f"`{name}`"


def key_uniqueness(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, exact distinct non-null keys and whether they are equal."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_keys")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "distinct_keys",
        (F.col("rows") == F.col("distinct_keys")).alias("is_unique"),
    )


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share per label value, null being its own value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def presence_by_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Per label: rows, non-null websites / socials / phones, mean confidence.

    Runs on the raw text, so '[]' and malformed text count as present.
    """
    return df.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("websites").alias("websites_present"),
        F.count("socials").alias("socials_present"),
        F.count("phones").alias("phones_present"),
        F.avg(missing_to_null(F.col("confidence"))).alias("mean_confidence"),
    )


def provenance_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per source_dataset before and after de-duplication, plus an 'all' row."""
    b = before.groupBy("source_dataset").agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy("source_dataset").agg(F.count(F.lit(1)).alias("rows_after"))
    per_tag = b.join(a, "source_dataset", "full_outer").select(
        "source_dataset",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    )
    totals = per_tag.agg(
        F.lit("all").alias("source_dataset"),
        F.sum("rows_before").cast("bigint").alias("rows_before"),
        F.sum("rows_after").cast("bigint").alias("rows_after"),
    )
    return per_tag.unionByName(totals)


def staleness_distribution(df: DataFrame, age: str = "days_since_latest_update") -> DataFrame:
    """Rows in four age bands (<= 180, 181-365, 366-730, > 730) and the fresh share."""
    d = F.col(age)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d <= 180).alias("fresh"),
        F.count_if((d > 180) & (d <= 365)).alias("aged_181_365"),
        F.count_if((d > 365) & (d <= 730)).alias("aged_366_730"),
        F.count_if(d > 730).alias("aged_over_730"),
    ).withColumn("fresh_share", F.try_divide(F.col("fresh").cast("double"), F.col("rows")))


def guarded_corr(a: Column, b: Column) -> Column:
    """Sample Pearson r over rows where both are non-null; null for zero variance."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    spread = F.stddev_samp(aa) * F.stddev_samp(bb)
    return F.when(spread > 0, F.try_divide(F.covar_samp(aa, bb), spread))


# Decimal places kept in a reported correlation: below this, r is rounding
# noise of the summation order, and its sign would be arbitrary.
CORRELATION_DIGITS = 12


def target_correlations(df: DataFrame, cols: list[str], target: str = "open") -> DataFrame:
    """Pearson r of each column with the target, ranked by |r| (nulls last, ties by name)."""
    stats = df.agg(
        *[
            F.round(guarded_corr(F.col(_q(c)), F.col(target)), CORRELATION_DIGITS).alias(f"r__{i}")
            for i, c in enumerate(cols)
        ]
    )
    long = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"r__{i}").alias("correlation"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.feature", "s.correlation")
    r = F.col("correlation")
    ranked = long.withColumns(
        {
            "abs_correlation": F.abs(r),
            "direction": F.when(r > 0, F.lit("positive")).when(r < 0, F.lit("negative")),
        }
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature"))
        ),
    )
    return ranked.withColumn("top5", F.col("rank") <= 5)


def class_mean_comparison(df: DataFrame, cols: list[str], target: str = "open") -> DataFrame:
    """Per feature: mean among open and closed rows, their difference, class sizes."""
    is_open, is_closed = F.col(target) == 1, F.col(target) == 0
    aggs = [F.count_if(is_open).alias("open_rows"), F.count_if(is_closed).alias("closed_rows")]
    for i, c in enumerate(cols):
        x = F.col(_q(c)).cast("double")
        aggs.append(F.avg(F.when(is_open, x)).alias(f"o__{i}"))
        aggs.append(F.avg(F.when(is_closed, x)).alias(f"c__{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"o__{i}").alias("open_mean"),
            F.col(f"c__{i}").alias("closed_mean"),
        )
        for i, c in enumerate(cols)
    ]
    return (
        stats.select(F.explode(F.array(*rows)).alias("s"), "open_rows", "closed_rows")
        .select("s.feature", "s.open_mean", "s.closed_mean", "open_rows", "closed_rows")
        .withColumn("difference", F.col("open_mean") - F.col("closed_mean"))
        .select("feature", "open_mean", "closed_mean", "difference", "open_rows", "closed_rows")
    )


def low_variance_features(df: DataFrame, cols: list[str], below: float = 0.01) -> DataFrame:
    """Features with sample variance below ``below``, lowest first, ties by name."""
    stats = df.agg(*[F.var_samp(F.col(_q(c)).cast("double")).alias(f"v__{i}") for i, c in enumerate(cols)])
    long = stats.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.col(f"v__{i}").alias("variance")) for i, c in enumerate(cols)]
            )
        ).alias("s")
    ).select("s.feature", "s.variance")
    kept = long.where(F.col("variance") < F.lit(below))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy("variance", "feature")))


def pair_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sums over the rows where both columns of a pair are non-null: i, j, n, sx, sy, sxx, syy, sxy.

    Every task sums its rows for all pairs at once and returns one row per
    pair, so nothing is copied per pair and little is shuffled. Columns are
    centred first, which keeps the sums of squares exact.
    """
    means = df.agg(*[F.coalesce(F.avg(F.col(_q(c)).cast("double")), F.lit(0.0)) for c in cols]).first()
    numbers = df.select(*[(F.col(_q(c)).cast("double") - m).alias(f"x{i}") for i, (c, m) in enumerate(zip(cols, means))])
    first, second = np.triu_indices(len(cols), 1)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(cols), len(cols)))
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            known = (~np.isnan(x)).astype(np.float64)
            x = np.nan_to_num(x)
            total += [known.T @ known, x.T @ known, known.T @ x, (x * x).T @ known, known.T @ (x * x), x.T @ x]
        names = ["n", "sx", "sy", "sxx", "syy", "sxy"]
        yield pd.DataFrame({"i": first, "j": second} | {k: v[first, second] for k, v in zip(names, total)})

    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    parts = numbers.mapInPandas(add, "i int, j int, " + ", ".join(f"{c} double" for c in sums))
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in sums])


def correlated_pairs(df: DataFrame, cols: list[str], above: float = 0.9) -> DataFrame:
    """Pairs i < j (in the given order) with |r| > ``above``; constant columns never qualify.

    r uses the rows where both values are non-null.
    """
    n = F.col("n")
    vx, vy = F.col("sxx") - F.col("sx") ** 2 / n, F.col("syy") - F.col("sy") ** 2 / n
    # What is left of a constant column after centring is rounding.
    varies = (n > 1) & (vx > F.col("sxx") * 1e-12) & (vy > F.col("syy") * 1e-12)
    r = F.when(varies, (F.col("sxy") - F.col("sx") * F.col("sy") / n) / F.sqrt(vx * vy))
    names = F.array(*[F.lit(c) for c in cols])
    return (
        pair_sums(df, cols)
        .where(F.abs(r) > above)
        .select(
            F.element_at(names, F.col("i") + 1).alias("feature_a"),
            F.element_at(names, F.col("j") + 1).alias("feature_b"),
            r.alias("correlation"),
        )
    )


def matrix_summary(matrix: DataFrame, version: int, n_fixed: int, target: str = "open") -> DataFrame:
    """Rows, feature count (fixed + one-hot values), open share and conflict rate."""
    conflict = (
        F.avg(F.col("has_conflicting_websites")).alias("conflicting_website_rate")
        if version == 1
        else F.lit(None).cast("double").alias("conflicting_website_rate")
    )
    return matrix.agg(
        F.lit(version).alias("version"),
        F.count(F.lit(1)).alias("rows"),
        (F.lit(n_fixed) + F.count_distinct("category_simple")).cast("int").alias("n_features"),
        F.avg(F.col(target).cast("double")).alias("open_share"),
        conflict,
    )


def preview_places(df: DataFrame, n: int = 10, labelled_only: bool = True) -> DataFrame:
    """First n rows by id, optionally only rows labelled 0 or 1, with contact columns."""
    rows = df.where(F.col("open").isin(0, 1)) if labelled_only else df
    return rows.select("id", "websites", "socials", "phones", "open").orderBy("id").limit(n)
