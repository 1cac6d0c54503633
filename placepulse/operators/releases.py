"""Release comparison: box filters, the snapshot diff, labels, sampling, geometry.

The diff is the one wide shuffle of the truth-set job: both releases are
hash-partitioned on ``id`` and joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placepulse.functions.geo import bbox_inside, city_box
from placepulse.sources.sinks import stage_table
from placepulse.sources.tables import release_rows

# Values the diff carries: current value, else previous.
CARRIED = ["names", "categories", "websites", "socials", "emails", "phones", "brand", "addresses", "sources"]
# Columns copied as base_<column> from the previous observation.
BASE = ["names", "categories", "confidence", "websites", "socials", "emails", "phones", "brand", "addresses", "sources"]

# Default class caps of the truth-set sample: label -> rows kept.
DEFAULT_CAPS = {0: 3000, 1: 6000}


def bbox_filter(df: DataFrame, city: str | tuple[float, float, float, float]) -> DataFrame:
    """Places whose bbox lies wholly inside a named city box (or an explicit box)."""
    box = city_box(city) if isinstance(city, str) else city
    return df.where(bbox_inside(box))


def lookup_place(df: DataFrame, place_id: str, release: str) -> DataFrame:
    """id and geometry of one place id in one release; repeats kept."""
    return release_rows(df, release).where(F.col("id") == F.lit(place_id)).select("id", "geometry")


def snapshot_diff(previous: DataFrame, current: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pair previous and current rows by id (full outer semantics).

    Every matching pair of rows is one row (repeats multiply); an unmatched
    row gives one row. Carried columns take the current value, else the
    previous one; confidence and operating_status are current only;
    ``in_current`` marks pairs with a current row; ``base_<column>`` holds
    the previous values. Null ids are dropped. ``by`` names extra key
    columns present on both sides (for example a release-pair index), so
    several diffs run as one join; they lead the output.
    """
    keys = [*(by or []), "id"]
    prev_cols = [c for c in BASE if c in previous.columns]
    curr_cols = [c for c in set(BASE) | {"operating_status"} if c in current.columns]
    p = previous.where(F.col("id").isNotNull()).select(
        *keys, *[F.col(c).alias(f"_p_{c}") for c in prev_cols], F.lit(1).alias("_p_present")
    )
    c = current.where(F.col("id").isNotNull()).select(
        *keys, *[F.col(x).alias(f"_c_{x}") for x in curr_cols], F.lit(1).alias("_c_present")
    )
    paired = p.join(c, keys, "full_outer")

    def cur(name: str):
        return F.col(f"_c_{name}") if f"_c_{name}" in paired.columns else F.lit(None)

    def prv(name: str):
        return F.col(f"_p_{name}") if f"_p_{name}" in paired.columns else F.lit(None)

    out = [F.col(k) for k in keys]
    for name in ["names", "categories"]:
        out.append(F.coalesce(cur(name), prv(name)).alias(name))
    out.append(cur("confidence").alias("confidence"))
    for name in ["websites", "socials", "emails", "phones", "brand", "addresses", "sources"]:
        out.append(F.coalesce(cur(name), prv(name)).alias(name))
    out.append(cur("operating_status").cast("string").alias("operating_status"))
    out.append(F.coalesce(F.col("_c_present"), F.lit(0)).alias("in_current"))
    out += [prv(name).alias(f"base_{name}") for name in BASE]
    return paired.select(*out)


def status_label(diff: DataFrame) -> DataFrame:
    """label 0 when the place vanished or its current status is exactly 'closed', else 1.

    Drops ``in_current`` and ``operating_status``.
    """
    label = (
        F.when(F.col("in_current") == 0, F.lit(0))
        .when(F.coalesce(F.col("operating_status") == F.lit("closed"), F.lit(False)), F.lit(0))
        .otherwise(F.lit(1))
    )
    return diff.withColumn("label", label).drop("in_current", "operating_status")


def tag_provenance(df: DataFrame, name: str, blank_sources: bool = True) -> DataFrame:
    """Add source_dataset; for release rows also null sources, emails and their base twins.

    Release rows carry provenance only through the tag, so their sources
    and emails are blanked unless ``blank_sources`` is False.
    """
    out = df.withColumn("source_dataset", F.lit(name))
    if blank_sources:
        for c in ["sources", "emails", "base_sources", "base_emails"]:
            if c in out.columns:
                out = out.withColumn(c, F.lit(None).cast(out.schema[c].dataType))
    return out


# Hash ranges that class sizes are counted in before a sample is drawn, and
# parts that a class is split into while it is drawn.
DRAW_BITS = 16
DRAW_PARTS = 64


def class_capped_sample(
    df: DataFrame, caps: dict[int, int] | None = None, seed: int = 42, label: str = "label"
) -> DataFrame:
    """Exactly min(cap, n) rows per label, drawn without replacement in one pass.

    Rows are drawn in the order of a seeded hash of their id. They are dealt
    to parts by that hash; each part keeps no more rows of a label than its cap,
    and what is left of all parts is ranked once more.
    """
    caps = caps or DEFAULT_CAPS
    cap = F.create_map(*[F.lit(v) for pair in caps.items() for v in pair])[F.col(label)]
    keyed = df.where(F.col(label).isin(*caps)).withColumn("_draw", F.xxhash64(F.lit(seed), "id"))
    for parts in ([label, F.pmod("_draw", F.lit(DRAW_PARTS))], [label]):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy("_draw", "id"))
        keyed = keyed.withColumn("_place", place).where(F.col("_place") <= cap)
    return keyed.drop("_draw", "_place")


def pair_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How many closed (n0) and open (n1) pairs the diff of two releases has per id.

    Counting rows per id answers that without pairing them; only ids and
    statuses are read.
    """
    closed = F.coalesce(F.col("operating_status") == "closed", F.lit(False))
    rows = previous.select("id", F.lit(False).alias("_now"), F.lit(False).alias("_closed")).union(
        current.select("id", F.lit(True), closed)
    )
    p, c, k = (F.col(name) for name in ("_p", "_c", "_k"))
    per_id = rows.where("id is not null").groupBy("id").agg(
        F.count_if(~F.col("_now")).alias("_p"), F.count_if("_now").alias("_c"), F.count_if("_closed").alias("_k")
    )
    return per_id.select(
        "id",
        F.when(c == 0, p).otherwise(F.greatest(p, F.lit(1)) * k).alias("n0"),
        (F.greatest(p, F.lit(1)) * (c - k)).alias("n1"),
    )


def sampled_pairs(
    previous: DataFrame, current: DataFrame, caps: dict[int, int] | None = None, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Labelled pairs of two releases, exactly min(cap, n) per label, and the pairs per label before that.

    Ids are chosen on counts of their pairs, in the order of a seeded hash.
    Only the rows of chosen ids are then read in full and paired, so the wide
    columns of all other places are never shuffled.
    """
    caps = caps or DEFAULT_CAPS
    spark = previous.sparkSession
    drawn = pair_counts(previous, current).withColumn("_draw", F.xxhash64(F.lit(seed), "id"))
    drawn = stage_table(spark, drawn, "pairs-per-id")
    reach = F.shiftright("_draw", 64 - DRAW_BITS)
    # At most 2 ** DRAW_BITS rows, whatever the number of places.
    ranges = drawn.groupBy(reach.alias("_range")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    so_far = Window.orderBy("_range")
    found = ranges.select("_range", "n0", "n1", *[F.sum(f"n{v}").over(so_far).alias(f"_sum{v}") for v in (0, 1)])
    ends = [F.min(F.when(F.col(f"_sum{v}") >= caps.get(v, 0), F.col("_range"))).alias(f"_last{v}") for v in (0, 1)]
    totals = found.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), *ends).first()
    near = F.lit(False)
    for value in caps:
        last = totals[f"_last{value}"]
        near = near | ((F.col(f"n{value}") > 0) & (F.lit(True) if last is None else reach <= last))
    chosen = stage_table(spark, drawn.where(near).select("id"), "chosen-ids")
    pairs = status_label(snapshot_diff(*(rows.join(chosen, "id", "left_semi") for rows in (previous, current))))
    counts = [(v, totals[f"n{v}"], min(totals[f"n{v}"], caps[v])) for v in sorted(caps) if totals[f"n{v}"]]
    return (
        class_capped_sample(pairs, caps, seed),
        spark.createDataFrame(counts, "label int, rows_before long, rows_after long"),
    )


def fetch_by_ids(release: DataFrame, wanted: DataFrame) -> DataFrame:
    """id, geometry of release rows whose id appears in ``wanted`` (a semi join).

    The wanted ids stay distributed; the semi join never expands a release
    row, however often its id repeats in ``wanted``.
    """
    ids = wanted.select("id").where(F.col("id").isNotNull())
    return release.join(ids, "id", "left_semi").select("id", "geometry")


def attach_geometry(df: DataFrame, release: DataFrame) -> DataFrame:
    """Replace any geometry of ``df`` by the release geometry of its id (null if none)."""
    base = df.drop("geometry") if "geometry" in df.columns else df
    return base.join(release.select("id", "geometry"), "id", "left")
