"""Classification quality from a scored table: confusion counts, AUC, segments.

A scored table has one row per scored place with ``open`` (truth),
``p_open`` (probability of open) and ``prediction``, plus grouping columns
such as version, model and fold. Confusion counts are one aggregation per
group. The exact ROC AUC needs the rank of every score inside its group; it
is computed from score ranges so that no group is ever sorted in a single
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Order in which models win ties for "best model".
MODEL_ORDER = ["CatBoost", "XGBoost", "Logistic Regression"]

# Segments are scored only when they hold more rows than this.
MIN_SEGMENT_ROWS = 30

# Score ranges that spread the exact AUC over tasks.
RANGES_PER_HALVING = 256


def confusion_counts(df: DataFrame, by: list[str], truth: str = "open", pred: str = "prediction") -> DataFrame:
    """n00, n01, n10, n11 (truth, prediction) and rows per group."""
    t, p = F.col(truth), F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((t == 0) & (p == 0)).alias("n00"),
        F.count_if((t == 0) & (p == 1)).alias("n01"),
        F.count_if((t == 1) & (p == 0)).alias("n10"),
        F.count_if((t == 1) & (p == 1)).alias("n11"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def balanced_accuracy_of(n00: Column, n01: Column, n10: Column, n11: Column) -> Column:
    """Mean recall over the label values present in the rows."""
    neg, pos = n00 + n01, n10 + n11
    r0 = F.when(neg > 0, _ratio(n00, neg))
    r1 = F.when(pos > 0, _ratio(n11, pos))
    present = F.when(neg > 0, 1).otherwise(0) + F.when(pos > 0, 1).otherwise(0)
    total = F.coalesce(r0, F.lit(0.0)) + F.coalesce(r1, F.lit(0.0))
    return F.when(present > 0, total / present)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Balanced accuracy, macro F1, closed precision and recall from confusion counts."""
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    seen0 = (n00 + n01 + n10) > 0
    seen1 = (n11 + n10 + n01) > 0
    f1_0 = F.when(seen0, _ratio(2 * n00, 2 * n00 + n10 + n01))
    f1_1 = F.when(seen1, _ratio(2 * n11, 2 * n11 + n01 + n10))
    classes = F.when(seen0, 1).otherwise(0) + F.when(seen1, 1).otherwise(0)
    macro = F.when(
        classes > 0, (F.coalesce(f1_0, F.lit(0.0)) + F.coalesce(f1_1, F.lit(0.0))) / classes
    )
    return counts.withColumns(
        {
            "balanced_accuracy": balanced_accuracy_of(n00, n01, n10, n11),
            "macro_f1": macro,
            "closed_precision": F.coalesce(_ratio(n00, n00 + n10), F.lit(0.0)),
            "closed_recall": F.coalesce(_ratio(n00, n00 + n01), F.lit(0.0)),
        }
    )


def classification_metrics(df: DataFrame, by: list[str]) -> DataFrame:
    """Pooled balanced accuracy, macro F1, closed precision and recall per group."""
    return with_metrics(confusion_counts(df, by)).select(
        *by, "balanced_accuracy", "macro_f1", "closed_precision", "closed_recall"
    )


def score_range(score: Column) -> Column:
    """Number of the range that a probability falls in, ascending with it.

    Scores crowd near 0 and 1, so ranges narrow towards both ends: every
    halving of the distance to the nearer end has ``RANGES_PER_HALVING``.
    """
    distance = F.least(score, F.lit(1.0) - score)
    step = F.coalesce(F.floor(F.log2(distance) * RANGES_PER_HALVING), F.lit(-(1 << 30)))
    return F.when(score < 0.5, step).otherwise(-step)


def roc_auc(df: DataFrame, by: list[str], score: str = "p_open", truth: str = "open") -> DataFrame:
    """Exact ROC AUC per group, ties worth one half; null for a one-class group.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N).
    Rows are first collapsed to distinct scores, so ties cost nothing. A window
    inside each (group, range) counts the negatives below each score there;
    each range then becomes one row, and a window over these few rows adds the
    negatives of lower ranges. No group is sorted in one task.
    """
    s = F.col(score).cast("double")
    scores = df.where(s.isNotNull()).groupBy(*by, score_range(s).alias("_range"), s.alias("_s")).agg(
        F.count_if(F.col(truth) == 1).alias("_pos"), F.count_if(F.col(truth) == 0).alias("_neg")
    )

    def lower(partition: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_neg").over(earlier), F.lit(0))

    won = F.col("_pos") * (lower([*by, "_range"], "_s") + F.col("_neg") / 2)
    ranges = scores.withColumn("_won", won).groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in ("_won", "_pos", "_neg")])
    ranges = ranges.withColumn("_won", F.col("_won") + F.col("_pos") * lower(by, "_range"))
    totals = ranges.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("_won", "_pos", "_neg")])
    pairs = (F.col("_pos") * F.col("_neg")).cast("double")
    return totals.select(*by, F.when(pairs > 0, F.col("_won") / pairs).alias("roc_auc"))


def cv_leaderboard(df: DataFrame, by: list[str] | None = None, fold: str = "fold") -> DataFrame:
    """Per group, the mean over folds of the five metrics (not pooled).

    Folds whose AUC is null are left out of the AUC mean; ``folds`` counts
    the folds present.
    """
    by = by or ["version", "model"]
    keys = [*by, fold]
    per_fold = classification_metrics(df, keys).join(roc_auc(df, keys), keys, "left")
    return per_fold.groupBy(*by).agg(
        F.avg("balanced_accuracy").alias("balanced_accuracy"),
        F.avg("roc_auc").alias("roc_auc"),
        F.avg("macro_f1").alias("macro_f1"),
        F.avg("closed_precision").alias("closed_precision"),
        F.avg("closed_recall").alias("closed_recall"),
        F.count(F.lit(1)).cast("int").alias("folds"),
    )


def label_trust(df: DataFrame, threshold: float = 0.90) -> DataFrame:
    """p_label (probability of the given label), mislabel_score and the suspect flag.

    The cut-off ``1 - threshold`` is computed in double precision, so with
    0.90 it lies slightly below 0.1 and a p_label of exactly 0.1 is kept.
    """
    cut = 1.0 - threshold
    p_label = F.when(F.col("open") == 1, F.col("p_open")).otherwise(F.lit(1.0) - F.col("p_open"))
    return df.withColumns(
        {"p_label": p_label, "mislabel_score": F.lit(1.0) - p_label}
    ).withColumn("suspect", F.col("p_label") < F.lit(cut))


def suspect_counts(trusted: DataFrame) -> DataFrame:
    """Suspect rows per label value."""
    return trusted.groupBy("open").agg(F.count_if("suspect").alias("suspect_rows"), F.count(F.lit(1)).alias("rows"))


def refine_labels(scored: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Rows whose given label the model does not strongly contradict, one per id.

    Suspect rows are removed, never flipped.
    """
    trusted = label_trust(scored, threshold)
    return trusted.where(~F.col("suspect")).select("id", "open").distinct()


def worst_labels(scored: DataFrame, k: int = 10, threshold: float = 0.90) -> DataFrame:
    """The k rows with the largest mislabel_score (ties by id), if any row is suspect.

    The guard is part of the plan: the top-k is joined to a one-row flag
    that exists only when some row is suspect, so no driver round trip is
    needed.
    """
    trusted = label_trust(scored, threshold)
    rows = trusted.select("id", "open", "p_open", "mislabel_score", "suspect").distinct()
    any_suspect = rows.agg(F.max(F.col("suspect").cast("int")).alias("_any")).where(F.col("_any") == 1)
    top = rows.orderBy(F.desc("mislabel_score"), F.asc("id")).limit(k).withColumn("_k", F.lit(1))
    flagged = any_suspect.select(F.lit(1).alias("_k"))
    return top.join(F.broadcast(flagged), "_k", "left_semi").select("id", "open", "p_open", "mislabel_score")


def segment_accuracy(df: DataFrame, by: list[str], segment: Column, name: str) -> DataFrame:
    """Rows and balanced accuracy (null unless > 30 rows) of the rows inside ``segment``."""
    inside = df.where(F.coalesce(segment, F.lit(False)))
    counts = confusion_counts(inside, by)
    scored = counts.withColumn(
        f"{name}_balanced_accuracy",
        F.when(
            F.col("rows") > MIN_SEGMENT_ROWS,
            balanced_accuracy_of(*(F.col(c) for c in ("n00", "n01", "n10", "n11"))),
        ),
    )
    return scored.select(*by, F.col("rows").alias(f"{name}_rows"), f"{name}_balanced_accuracy")


def _all_groups(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*by).distinct()


def brand_gap(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Balanced accuracy of brand and non-brand rows, their gap and its significance."""
    by = by or ["version", "model"]
    brand = segment_accuracy(df, by, F.col("is_brand") == 1, "brand")
    nonbrand = segment_accuracy(df, by, F.col("is_brand") == 0, "nonbrand")
    out = _all_groups(df, by).join(brand, by, "left").join(nonbrand, by, "left")
    gap = F.col("brand_balanced_accuracy") - F.col("nonbrand_balanced_accuracy")
    return out.select(
        *by,
        F.coalesce("brand_rows", F.lit(0)).alias("brand_rows"),
        F.coalesce("nonbrand_rows", F.lit(0)).alias("nonbrand_rows"),
        "brand_balanced_accuracy",
        "nonbrand_balanced_accuracy",
        gap.alias("gap"),
        (F.abs(gap) > F.lit(0.05)).alias("significant"),
    )


def churn_segment_accuracy(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Balanced accuracy at or above the group's median churn risk versus the rest.

    The exact median aggregate keeps one counter per distinct risk value, and
    risks are per-category rates, so its state stays small.
    """
    by = by or ["version", "model"]
    medians = df.groupBy(*by).agg(F.median("category_churn_risk").alias("risk_median"))
    rows = df.join(medians, by)
    high_seg = F.col("category_churn_risk") >= F.col("risk_median")
    high = segment_accuracy(rows, by, high_seg, "high")
    low = segment_accuracy(rows, by, ~F.coalesce(high_seg, F.lit(False)), "low")
    return (
        medians.join(high, by, "left")
        .join(low, by, "left")
        .select(
            *by,
            "risk_median",
            F.coalesce("high_rows", F.lit(0)).alias("high_rows"),
            F.coalesce("low_rows", F.lit(0)).alias("low_rows"),
            "high_balanced_accuracy",
            "low_balanced_accuracy",
        )
    )


def version_improvement(leaderboard: DataFrame, base: int = 2, new: int = 3) -> DataFrame:
    """Per model with both versions: change in mean-over-folds balanced accuracy."""
    wide = (
        leaderboard.where(F.col("version").isin(base, new))
        .groupBy("model")
        .pivot("version", [base, new])
        .agg(F.first("balanced_accuracy"))
        .select("model", F.col(str(base)).alias("base_score"), F.col(str(new)).alias("new_score"))
        .where(F.col("base_score").isNotNull() & F.col("new_score").isNotNull())
    )
    change = F.col("new_score") - F.col("base_score")
    return wide.withColumns(
        {
            "change": change,
            "percent_change": F.when(
                F.col("base_score") != 0, F.lit(100.0) * change / F.col("base_score")
            ),
            "band": F.when(change > 0.01, F.lit("large")).when(change > 0, F.lit("small")).otherwise(F.lit("none")),
        }
    )


def best_model_per_version(
    leaderboard: DataFrame, scored: DataFrame, baseline: int = 2, model_order: list[str] | None = None
) -> DataFrame:
    """Best model per version (ties to the first listed model) and its gain over the baseline."""
    order = model_order or MODEL_ORDER
    rank = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model")), F.lit(len(order) + 1))
    best = leaderboard.groupBy("version").agg(
        F.min_by(
            F.struct(F.col("model").alias("best_model"), F.col("balanced_accuracy").alias("best_score")),
            F.struct((-F.col("balanced_accuracy")).alias("neg"), rank.alias("rank"), F.col("model").alias("name")),
        ).alias("b")
    ).select("version", "b.best_model", "b.best_score")
    base = best.where(F.col("version") == baseline).select(F.col("best_score").alias("_base"))
    with_base = (
        best.withColumn("_k", F.lit(1))
        .join(F.broadcast(base.withColumn("_k", F.lit(1))), "_k", "left")
        .drop("_k")
    )
    counts = scored.groupBy("version", F.col("model").alias("best_model")).agg(F.count(F.lit(1)).alias("rows"))
    return with_base.join(counts, ["version", "best_model"], "left").select(
        "version",
        "best_model",
        "best_score",
        (F.col("best_score") - F.col("_base")).alias("gain"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )
