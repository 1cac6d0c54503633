"""Queries and jobs that start from the map release table.

The release table holds one row per place per release with nested columns.
Release names are the only values that reach the driver (a handful of
distinct strings); everything else stays a distributed plan. Per-row
feature queries are pure projections: no shuffle, and the scan reads only
the nested fields they touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.functions.geo import CITY_BOXES, bbox_inside, city_box
from placepulse.operators import features as feat
from placepulse.operators import profile
from placepulse.operators.releases import (
    DEFAULT_CAPS,
    bbox_filter,
    class_capped_sample,
    lookup_place,
    sampled_pairs,
    snapshot_diff,
    status_label,
    tag_provenance,
)
from placepulse.operators.setops import concat_truth_sets, merge_cities, union_labelled
from placepulse.sources import tables
from placepulse.sources.encode import encode_nested
from placepulse.sources.sinks import stage_table

RELEASES = "place_releases"
LABELLED = "labelled_pairs"

# Columns of a flat city snapshot, in stored order.
SNAPSHOT_COLUMNS = [
    "id", "names", "categories", "confidence", "websites", "socials", "emails", "phones",
    "brand", "addresses", "geometry", "sources", "operating_status",
]

# Nested columns of a release written as JSON text in a flat snapshot.
ENCODED_COLUMNS = [
    "names", "categories", "websites", "socials", "emails", "phones", "brand", "addresses", "sources",
]

# Minimum labelled pairs for a category to get a closure rate.
MIN_CATEGORY_PAIRS = 10


def releases(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, RELEASES)


def newest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest release (text order)."""
    return tables.newest_release_rows(releases(spark, root))


def decoded_releases(spark: SparkSession, root: str) -> DataFrame:
    """Every release row with lists and sources in their typed form."""
    return feat.prepare_places(releases(spark, root))


# --- scans and filters -------------------------------------------------------


def scan_latest_releases(spark: SparkSession, root: str) -> DataFrame:
    """id, release and snapshot ('previous' / 'current') of the two newest releases."""
    return tables.scan_latest_releases(releases(spark, root)).select("id", "release", "snapshot")


def encode_newest_release(spark: SparkSession, root: str) -> DataFrame:
    """Newest release with its nested columns as JSON text (nulls kept)."""
    cols = ["id", *ENCODED_COLUMNS, "operating_status"]
    return encode_nested(newest_rows(spark, root).select(*cols), ENCODED_COLUMNS)


def bbox_filter_city(spark: SparkSession, root: str, city: str = "nyc") -> DataFrame:
    """Release rows (all releases) whose bbox lies inside a city box."""
    box = city_box(city)
    return bbox_filter(releases(spark, root), box).select(
        "id",
        "release",
        F.col("bbox.xmin").alias("xmin"),
        F.col("bbox.ymin").alias("ymin"),
        F.col("bbox.xmax").alias("xmax"),
        F.col("bbox.ymax").alias("ymax"),
    )


def lookup_first_place(
    spark: SparkSession, root: str, place_id: str | None = None, release: str | None = None
) -> DataFrame:
    """Geometry of one place in one release (default: the newest release).

    Without an id, the smallest id of that release is looked up, found by an
    aggregate so the choice follows the data.
    """
    rel = releases(spark, root)
    release = release or tables.newest_release(rel)
    if place_id is None:
        place_id = tables.release_rows(rel, release).agg(F.min("id").alias("id")).first()["id"]
    return lookup_place(rel, place_id, release)


# --- release comparison ------------------------------------------------------


def latest_diff(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """snapshot_diff of the two newest releases, optionally both cut to a city box."""
    rel = releases(spark, root)
    previous, current = tables.latest_two_releases(rel)
    prev_rows = tables.release_rows(rel, previous)
    curr_rows = tables.release_rows(rel, current)
    if city is not None:
        prev_rows, curr_rows = bbox_filter(prev_rows, city), bbox_filter(curr_rows, city)
    return snapshot_diff(prev_rows, curr_rows)


def snapshot_diff_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_diff(spark, root)


def status_label_latest(spark: SparkSession, root: str) -> DataFrame:
    """id and open/closed label of every pair of the two newest releases."""
    return status_label(latest_diff(spark, root)).select("id", "label")


def class_capped_sample_latest(
    spark: SparkSession, root: str, caps: dict[int, int] | None = None, seed: int = 42
) -> DataFrame:
    """Exactly min(cap, n) labelled pairs per label, drawn by a seeded hash."""
    labelled = status_label_latest(spark, root)
    return class_capped_sample(labelled, caps or DEFAULT_CAPS, seed).select("id", "label")


def pair_category(categories: str = "categories") -> F.Column:
    """Category of a pair: 'unknown' for a null struct, else its primary (may be null)."""
    c = F.col(categories)
    return F.when(c.isNull(), F.lit("unknown")).otherwise(c.getField("primary"))


def closure_rate_by_category(spark: SparkSession, root: str, min_pairs: int = MIN_CATEGORY_PAIRS) -> DataFrame:
    """Paired places and closed share per category between the two newest releases.

    One aggregation over the labelled pairs; partial aggregation on the map
    side keeps a hot category (a tenth of all rows) from landing whole in
    one task.
    """
    pairs = status_label(latest_diff(spark, root)).select(
        pair_category().alias("category"), "label"
    )
    return (
        pairs.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("places"), F.avg("label").alias("_open"))
        .where(F.col("places") >= min_pairs)
        .select("category", "places", (F.lit(1.0) - F.col("_open")).alias("churn_risk"))
    )


def release_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept, vanished, new, open and closed counts, overall and per city box.

    Pair counts follow from per-id row counts without materialising the
    pairs: an id with p previous and c current rows, k of them closed,
    yields p * c pairs of which p * k are closed (or p closed pairs when it
    vanished, c pairs with k closed when it is new). Each row is tagged with
    every scope it belongs to, so one aggregation on (scope, id) and one on
    scope answer all scopes in a single pass over the two releases.
    """
    rel = releases(spark, root)
    previous, current = tables.latest_two_releases(rel)
    rows = rel.where(F.col("release").isin(previous, current))
    scopes = [F.lit("all")] + [
        F.when(bbox_inside(box), F.lit(name)) for name, box in sorted(CITY_BOXES.items())
    ]
    tagged = rows.select(
        "id",
        (F.col("release") == F.lit(current)).alias("_is_current"),
        F.coalesce(F.col("operating_status") == F.lit("closed"), F.lit(False)).alias("_closed"),
        F.explode(F.array_compact(F.array(*scopes))).alias("scope"),
    )
    per_scope_rows = tagged.groupBy("scope").agg(
        F.count_if(~F.col("_is_current")).alias("previous_rows"),
        F.count_if(F.col("_is_current")).alias("current_rows"),
    )
    per_id = (
        tagged.where(F.col("id").isNotNull())
        .groupBy("scope", "id")
        .agg(
            F.count_if(~F.col("_is_current")).alias("p"),
            F.count_if(F.col("_is_current")).alias("c"),
            F.count_if(F.col("_is_current") & F.col("_closed")).alias("k"),
        )
    )
    p, c, k = F.col("p"), F.col("c"), F.col("k")
    total = F.when((p > 0) & (c > 0), p * c).otherwise(p + c)
    closed = F.when((p > 0) & (c > 0), p * k).when(p > 0, p).otherwise(k)
    per_id_counts = per_id.groupBy("scope").agg(
        F.sum(total - closed).cast("bigint").alias("open_pairs"),
        F.sum(closed).cast("bigint").alias("closed_pairs"),
        F.count_if((p > 0) & (c == 0)).alias("vanished"),
        F.count_if((p == 0) & (c > 0)).alias("new"),
    )
    every = spark.createDataFrame([(name,) for name in ["all", *sorted(CITY_BOXES)]], "scope string")
    counts = ["previous_rows", "current_rows", "open_pairs", "closed_pairs", "vanished", "new"]
    return (
        every.join(per_scope_rows, "scope", "left")
        .join(per_id_counts, "scope", "left")
        .select("scope", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])
    )


# --- per-row features of release rows ----------------------------------------


def website_conflict(spark: SparkSession, root: str) -> DataFrame:
    return feat.website_conflict(decoded_releases(spark, root)).select(
        "id", "release", "has_conflicting_websites"
    )


def digital_congruence(spark: SparkSession, root: str) -> DataFrame:
    return feat.digital_congruence(decoded_releases(spark, root)).select(
        "id", "release", "digital_congruence"
    )


def source_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.source_features(decoded_releases(spark, root)).select(
        "id", "release", "num_sources", "source_list", "source_has_msft", "is_cross_verified"
    )


def source_recency(spark: SparkSession, root: str) -> DataFrame:
    return feat.source_recency(decoded_releases(spark, root)).select(
        "id", "release", "days_since_latest_update", "days_since_oldest_update", "avg_days_since_update"
    )


def digital_presence(spark: SparkSession, root: str) -> DataFrame:
    return feat.digital_presence(decoded_releases(spark, root)).select(
        "id", "release", "has_website", "has_social", "has_phone", "len_socials"
    )


def social_platforms(spark: SparkSession, root: str) -> DataFrame:
    return feat.social_platforms(decoded_releases(spark, root)).select(
        "id", "release", "has_facebook", "has_instagram"
    )


def staleness_features(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.staleness_features(feat.source_recency(decoded_releases(spark, root)))
    return rows.select(
        "id", "release", "log_days_since_update", "is_stale_6mo", "is_stale_1yr", "is_stale_2yr", "recency_bucket"
    )


def brand_staleness(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.source_recency(decoded_releases(spark, root))
    rows = feat.brand_staleness(feat.brand_flag(feat.staleness_features(rows), 3))
    return rows.select("id", "release", "is_brand", "brand_x_stale", "nonbrand_stale_risk")


def address_query(spark: SparkSession, root: str) -> DataFrame:
    return feat.address_query(decoded_releases(spark, root)).select("id", "release", "query")


# --- city snapshots and truth sets -------------------------------------------


def extract_city(releases_df: DataFrame, city: str, release: str | None = None) -> DataFrame:
    """The flat snapshot of one release cut to a city box: 13 columns, nested as JSON text.

    No shuffle: a partition filter on the release, a box filter pushed to
    the scan, and a projection.
    """
    box = city_box(city)
    release = release or tables.newest_release(releases_df)
    rows = tables.release_rows(releases_df, release).where(bbox_inside(box))
    snapshot = rows.select(*SNAPSHOT_COLUMNS)
    return encode_nested(snapshot, ENCODED_COLUMNS)


def extract_city_snapshot(
    spark: SparkSession, root: str, city: str = "nyc", release: str | None = None
) -> DataFrame:
    """Cut a release to a city box, write it and make it the city's current snapshot.

    Every run writes a new folder; the view ``snapshot_<city>`` then names the
    newest one in place of any earlier.
    """
    snapshot = stage_table(spark, extract_city(releases(spark, root), city, release), f"snapshot-{city}")
    path = snapshot.inputFiles()[0].rpartition("/")[0]
    spark.sql(f"CREATE OR REPLACE VIEW snapshot_{city} AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"snapshot_{city}")


@dataclass(frozen=True)
class TruthSet:
    """A city truth set and the class counts reported while building it."""

    table: DataFrame
    label_counts: DataFrame


def build_truth(
    releases_df: DataFrame,
    city: str,
    hand: DataFrame | None = None,
    previous: str | None = None,
    current: str | None = None,
    caps: dict[int, int] | None = None,
    seed: int = 42,
    blank_sources: bool = True,
) -> TruthSet:
    """Label, sample, tag and stack one city's truth set.

    Both releases are cut to the box before the diff, so a place that moved
    out of the box counts as closed. The sample keeps exactly min(cap, n)
    pairs per label. Release rows are tagged ``overture_<city>``; hand rows
    (``season2``) keep their labels and rank first for de-duplication.
    Nested values become JSON text so release and hand rows share a schema.
    """
    box = city_box(city)
    if previous is None or current is None:
        previous, current = tables.latest_two_releases(releases_df)
    prev_rows = tables.release_rows(releases_df, previous).where(bbox_inside(box))
    curr_rows = tables.release_rows(releases_df, current).where(bbox_inside(box))
    return truth_of_snapshots(prev_rows, curr_rows, city, hand, caps, seed, blank_sources)


def truth_of_snapshots(
    previous: DataFrame,
    current: DataFrame,
    city: str,
    hand: DataFrame | None = None,
    caps: dict[int, int] | None = None,
    seed: int = 42,
    blank_sources: bool = True,
) -> TruthSet:
    """The truth set of two releases that are already cut to a city."""
    sampled, counts = sampled_pairs(previous, current, caps, seed)
    tagged = tag_provenance(sampled, f"overture_{city}", blank_sources)
    encoded = encode_nested(tagged, [*ENCODED_COLUMNS, *[f"base_{c}" for c in ENCODED_COLUMNS]])
    if hand is not None:
        hand = hand.withColumn("source_dataset", F.lit("season2"))
    return TruthSet(union_labelled(hand, encoded), counts)


def city_truth_set(
    spark: SparkSession, root: str, city: str, stage: bool = True, pair: tuple[str, str] | None = None
) -> DataFrame:
    """The written truth set of one city, hand labels included.

    The rows per label before and after sampling are written beside it.
    """
    rel = releases(spark, root)
    previous, current = pair or tables.latest_two_releases(rel)
    truth = build_truth(rel, city, tables.read_table(spark, root, LABELLED), previous, current)
    if not stage:
        return truth.table
    stage_table(spark, truth.label_counts, f"truth-{city}-label-counts")
    return stage_table(spark, truth.table, f"truth-{city}")


def build_truth_set(spark: SparkSession, root: str, city: str = "nyc") -> DataFrame:
    """id, label and source_dataset of one city's written truth set."""
    return city_truth_set(spark, root, city).select("id", "label", "source_dataset")


@dataclass(frozen=True)
class MergedTruth:
    """The cities' truth sets, all their rows together, and one row per id."""

    cities: dict[str, DataFrame]
    before: DataFrame
    after: DataFrame


def merged_truth(spark: SparkSession, root: str, cities: tuple[str, ...] = ("nyc", "sf")) -> MergedTruth:
    """Truth sets of the cities (in order), and their merge to one row per id, both written.

    The rows per provenance before and after the merge are written as well.
    """
    pair = tables.latest_two_releases(releases(spark, root))
    sets = [city_truth_set(spark, root, city, pair=pair) for city in cities]
    merged = stage_table(spark, merge_cities(sets), "truth-merged")
    both = concat_truth_sets(sets)
    stage_table(spark, profile.provenance_counts(both, merged), "truth-merged-counts")
    return MergedTruth(dict(zip(cities, sets, strict=True)), both, merged)


def merge_city_truth_sets(spark: SparkSession, root: str) -> DataFrame:
    return merged_truth(spark, root).after.select("id", "label", "source_dataset")


def provenance_counts(spark: SparkSession, root: str) -> DataFrame:
    truth = merged_truth(spark, root)
    return profile.provenance_counts(truth.before, truth.after)


def release_to_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Two cities' truth sets, merged, turned into the written version-3 matrix.

    Each city's truth set and the merged set are written on the way; the
    matrix keeps ``source_dataset`` so accuracy can be split by provenance.
    """
    from placepulse.plans import matrices

    merged = merged_truth(spark, root).after
    m = matrices.features_v3(merged, None, carry=["source_dataset"])
    stored = stage_table(spark, matrices.one_hot_columns(m, 3, keep_category=True), "features-merged-v3")
    return stored.select("id", *matrices.V3_FEATURES, "category_simple", "open", "source_dataset")


def closure_rates_by_release_pair(
    spark: SparkSession, root: str, min_pairs: int = MIN_CATEGORY_PAIRS
) -> DataFrame:
    """Closed share per category for every pair of consecutive releases, oldest first.

    The same pairing, labels and category rule as ``closure_rate_by_category``,
    over each consecutive (previous, current) pair of release names in text
    order, so a category's closure rate can be followed over time. Every row
    is keyed by the step it opens (as previous) and the step it closes (as
    current), and one join on (step, id) pairs all releases at once: the
    table is shuffled once however many releases it holds.
    """
    rel = releases(spark, root)
    names = tables.release_values(rel)
    if len(names) < 2:
        raise ValueError(f"need at least two releases, found {len(names)}: {names}")
    steps = spark.createDataFrame(
        [(name, i) for i, name in enumerate(names)], "release string, _position int"
    )
    positioned = rel.join(F.broadcast(steps), "release")
    last = len(names) - 1
    previous = positioned.where(F.col("_position") < last).withColumn("_step", F.col("_position"))
    current = positioned.where(F.col("_position") > 0).withColumn("_step", F.col("_position") - 1)
    pairs = status_label(snapshot_diff(previous, current, by=["_step"])).select(
        "_step", pair_category().alias("category"), "label"
    )
    rates = (
        pairs.where(F.col("category").isNotNull())
        .groupBy("_step", "category")
        .agg(F.count(F.lit(1)).alias("places"), F.avg("label").alias("_open"))
        .where(F.col("places") >= min_pairs)
    )
    labels_of = spark.createDataFrame(
        [(i, names[i], names[i + 1]) for i in range(last)], "_step int, previous_release string, current_release string"
    )
    return rates.join(F.broadcast(labels_of), "_step").select(
        "previous_release", "current_release", "category", "places", (F.lit(1.0) - F.col("_open")).alias("churn_risk")
    )


def closure_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Closed share of the places each provenance dataset listed in the previous release.

    Pairs and labels as ``closure_rate_by_category``; only pairs with a
    previous row count. A pair counts once for every distinct dataset name
    among its previous sources, names lower-cased with outer spaces removed
    (blank names skipped), so ``MSFT`` and ``msft`` are one source while
    ``microsoft_maps`` stays its own. One aggregation keyed by dataset, with
    partial aggregation before the shuffle.
    """
    pairs = status_label(latest_diff(spark, root)).where(F.col("base_sources").isNotNull())
    names = F.array_distinct(
        F.filter(
            F.transform("base_sources", lambda s: F.lower(F.trim(s.getField("dataset")))),
            lambda d: d.isNotNull() & (d != F.lit("")),
        )
    )
    listed = pairs.select(F.explode(names).alias("dataset"), "label")
    return listed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.col("label") == 0).alias("closed"),
        (F.lit(1.0) - F.avg("label")).alias("churn_risk"),
    )


def closure_history(spark: SparkSession, root: str) -> DataFrame:
    """Every closure over all releases, and the release in which the place came back.

    A place is open in a release if any of its rows there is not ``closed``. It
    closes where it is open in one release and closed or missing in the next.
    Each id keeps one state per release, whatever the number of its rows.
    """
    rel = releases(spark, root)
    names = tables.release_values(rel)
    closed = F.coalesce(F.col("operating_status") == "closed", F.lit(False))
    per_release = rel.groupBy("id", "release").agg(F.bool_or(~closed).alias("open"))
    states = per_release.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("release", "open"))).alias("states")
    )
    every = F.array(*[F.lit(name) for name in names])

    def is_open(release: F.Column) -> F.Column:
        return F.coalesce(F.try_element_at("states", release), F.lit(False))

    steps = F.transform(
        every,
        lambda release, i: F.struct(
            release.alias("closed_release"),
            F.when(F.array_contains(F.map_keys("states"), release), F.lit("status"))
            .otherwise(F.lit("vanished"))
            .alias("reason"),
            F.get(F.filter(every, lambda later: (later > release) & is_open(later)), F.lit(0)).alias("reopened_release"),
            (is_open(F.get(every, i - 1)) & ~is_open(release)).alias("closes"),
        ),
    )
    closures = states.select("id", F.inline(F.slice(steps, 2, max(len(names) - 1, 1))))
    return closures.where("closes").drop("closes")


def truth_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the release comparison and people agree on open and closed.

    The rule is applied per place id, so repeated release rows count once and
    every hand-labelled row counts once.
    """
    rel = releases(spark, root)
    previous, current = tables.latest_two_releases(rel)
    newest = F.col("release") == current
    not_closed = ~F.coalesce(F.col("operating_status") == "closed", F.lit(False))
    rule = (
        rel.where(F.col("release").isin(previous, current))
        .groupBy("id")
        .agg(F.bool_or(newest & not_closed).cast("int").alias("rule"))
    )
    hand = None
    for name, label in ((LABELLED, "label"), ("unpaired_labels", "open")):
        own = tables.read_table(spark, root, name).select(
            F.lit(name).alias("label_table"), "id", F.col(label).alias("hand")
        )
        hand = own if hand is None else hand.unionByName(own)
    pairs = hand.where(F.col("hand").isin(0, 1)).join(rule, "id", "left")
    counts = pairs.groupBy("label_table").agg(
        F.count("*").alias("labels"),
        F.count("rule").alias("matched"),
        F.count_if(F.expr("hand = 1 and rule = 1")).alias("both_open"),
        F.count_if(F.expr("hand = 0 and rule = 0")).alias("both_closed"),
        F.count_if(F.expr("hand = 0 and rule = 1")).alias("only_hand_closed"),
        F.count_if(F.expr("hand = 1 and rule = 0")).alias("only_rule_closed"),
    )
    both = spark.createDataFrame([(LABELLED,), ("unpaired_labels",)], "label_table string")
    numbers = [c for c in counts.columns if c != "label_table"]
    found = both.join(counts, "label_table", "left").fillna(0, numbers)
    agreement = F.try_divide(F.col("both_open") + F.col("both_closed"), F.col("matched"))
    return found.withColumn("agreement", agreement)
