"""Plan-shape and round-trip laws on the test tables.

* per-row features do not depend on partitioning;
* encoded snapshots parse back to the nested values they came from;
* the capped sample keeps exactly min(cap, n) rows per label;
* the truth-set merge leaves one row per id;
* no plan runs Python code per row, and the proximity join is an equi-join.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placepulse.operators import features as feat
from placepulse.operators.releases import class_capped_sample
from placepulse.operators import spatial as operators
from placepulse.plans import labels, matrices, releases, spatial
from placepulse.sources import tables
from placepulse.sources.sinks import stage_table


def root(folder: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_ignore_partitioning(spark):
    rel = releases.releases(spark, root())
    one = feat.website_conflict(feat.prepare_places(rel)).select("id", "release", "has_conflicting_websites")
    many = feat.website_conflict(feat.prepare_places(rel.repartition(7))).select(
        "id", "release", "has_conflicting_websites"
    )
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_encoded_snapshot_parses_back(spark):
    newest = releases.newest_rows(spark, root())
    encoded = releases.encode_newest_release(spark, root())
    schema = newest.schema
    decoded = encoded.select(
        "id",
        *[F.from_json(c, schema[c].dataType).alias(c) for c in releases.ENCODED_COLUMNS],
        "operating_status",
    )
    original = newest.select("id", *releases.ENCODED_COLUMNS, "operating_status")
    assert original.exceptAll(decoded).count() == 0
    nulls = encoded.where(F.col("categories").contains('"primary":null')).count()
    assert nulls == newest.where(F.col("categories").isNotNull() & F.col("categories.primary").isNull()).count()


def test_capped_sample_is_exact(spark):
    pairs = releases.status_label_latest(spark, root())
    n = {r["label"]: r["count"] for r in pairs.groupBy("label").count().collect()}
    caps = {0: max(1, n[0] // 2), 1: n[1] + 10}
    got = {r["label"]: r["count"] for r in class_capped_sample(pairs, caps).groupBy("label").count().collect()}
    assert got == {0: caps[0], 1: n[1]}
    again = class_capped_sample(pairs.repartition(5), caps)
    assert class_capped_sample(pairs, caps).exceptAll(again).count() == 0


def test_merged_truth_has_one_row_per_id(spark):
    merged = releases.merge_city_truth_sets(spark, root())
    assert merged.count() == merged.select("id").distinct().count()
    hand = labels.labelled(spark, root()).select("id").distinct()
    kept = merged.where(F.col("source_dataset") == "season2").select("id")
    assert hand.exceptAll(kept).count() == 0


def test_release_matrix_ids_are_unique(spark):
    m = releases.release_to_feature_matrix(spark, root("sf0.001"))
    assert m.count() == m.select("id").distinct().count()


def test_scan_latest_releases_needs_two(spark):
    rel = releases.releases(spark, root())
    one = rel.where(F.col("release") == tables.newest_release(rel))
    try:
        tables.scan_latest_releases(one)
    except ValueError:
        return
    raise AssertionError("a single release must be rejected")


def test_no_python_per_row_and_no_nested_loop(spark):
    for df in [
        releases.website_conflict(spark, root()),
        labels.delta_features(spark, root()),
        spatial.proximity_join(spark, root()),
        spatial.activity_per_place(spark, root()),
    ]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_proximity_join_keeps_pairs_as_rows(spark):
    places = [("a", 0.0, 0.0), ("a", 0.0, 0.0), (None, 0.0, 0.0), ("b", 5.0, 5.0), ("c", None, 1.0)]
    points = spark.createDataFrame([(1, 0.0, 0.0001, 7), (2, 0.0001, 0.0, 8)], "point_id int, lon double, lat double, mobility_intensity int")
    df = operators.proximity_join(spark.createDataFrame(places, "id string, lon double, lat double"), points)
    found = sorted((r.id or "", r.point_id or 0, r.mobility_intensity or 0) for r in df.collect())
    near = [(i, *p) for i in ("", "a", "a") for p in ((1, 7), (2, 8))]
    assert found == sorted([*near, ("b", 0, 0), ("c", 0, 0)])
    assert "collect_list" not in plan_text(df)


def test_bbox_filter_reaches_the_scan(spark):
    df = releases.bbox_filter_city(spark, root(), "sf")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "bbox.xmin" in text


def test_unknown_city_is_rejected(spark):
    try:
        releases.bbox_filter_city(spark, root(), "paris")
    except ValueError:
        return
    raise AssertionError("an unknown city must be rejected")


def test_release_folder_layout(spark):
    import tempfile

    rel = releases.releases(spark, root("sf0.001"))
    names = sorted(r["release"] for r in rel.select("release").distinct().collect())
    work = tempfile.mkdtemp(prefix="release-folders-")
    for name in names:
        target = os.path.join(work, name, "theme=places", "type=place")
        rel.where(F.col("release") == name).drop("release").write.parquet(target)
    assert tables.list_release_folders(spark, work) == names
    both = tables.scan_latest_release_folders(spark, work)
    counts = {r["snapshot"]: r["count"] for r in both.groupBy("snapshot").count().collect()}
    expected = {
        "previous": rel.where(F.col("release") == names[-2]).count(),
        "current": rel.where(F.col("release") == names[-1]).count(),
    }
    assert counts == expected
    assert set(both.columns) >= {"theme", "type", "release", "source_file"}


def test_truth_set_caps_and_hand_rows(spark):
    rel = releases.releases(spark, root())
    hand = labels.labelled(spark, root())
    truth = releases.build_truth(rel, "nyc", hand, caps={0: 40, 1: 90})
    table = truth.table
    sampled = {r["label"]: r["count"] for r in table.where(F.col("source_dataset") == "overture_nyc")
               .groupBy("label").count().collect()}
    before = {r["label"]: r["rows_before"] for r in truth.label_counts.collect()}
    assert sampled == {0: min(40, before[0]), 1: min(90, before[1])}
    assert table.where(F.col("source_dataset") == "season2").count() == hand.count()
    blank = table.where(F.col("source_dataset") == "overture_nyc").where(
        F.col("sources").isNotNull() | F.col("emails").isNotNull() | F.col("base_sources").isNotNull()
    )
    assert blank.count() == 0


def test_provenance_counts_of_hand_rows(spark):
    counts = {r["source_dataset"]: r for r in releases.provenance_counts(spark, root()).collect()}
    hand = labels.labelled(spark, root())
    assert counts["season2"]["rows_before"] == 2 * hand.count()
    assert counts["season2"]["rows_after"] == hand.select("id").distinct().count()
    tags = [t for t in counts if t != "all"]
    assert counts["all"]["rows_before"] == sum(counts[t]["rows_before"] for t in tags)
    assert counts["all"]["rows_after"] == sum(counts[t]["rows_after"] for t in tags)


def test_written_tables_never_replace_existing_paths(spark):
    import tempfile

    from placepulse.sources.sinks import write_table

    target = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "t")
    df = spark.range(3)
    assert write_table(df, target).count() == 3
    try:
        write_table(df, target)
    except Exception:
        return
    raise AssertionError("an existing table must not be replaced")


def test_release_diff_scans_and_shuffles_each_release_once(spark):
    df = releases.snapshot_diff_latest(spark, root())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Exchange hashpartitioning") == 2


def test_scope_without_rows_is_counted_as_zero(spark, tmp_path):
    rows = tables.read_table(spark, root(), "place_releases")
    rows.where("bbox.xmin > -100").write.parquet(str(tmp_path / "place_releases.parquet"))
    counts = {r["scope"]: r for r in releases.release_change_counts(spark, str(tmp_path)).collect()}
    assert set(counts) == {"all", "nyc", "sf"}
    assert sum(counts["sf"][1:]) == 0 and counts["nyc"]["current_rows"] > 0


def test_categories_that_differ_in_case_have_their_own_columns(spark):
    matrix = spark.createDataFrame(
        [("a", 1, "restaurant", 1), ("b", 2, "Restaurant", 0)], "id string, x int, category_simple string, open int"
    )
    stored = stage_table(spark, matrices.one_hot_columns(matrix, 3), "case-test")
    assert stored.columns == ["id", "x", "cat_Restaurant", "cat_restaurant", "open"]
    assert {r["id"]: (r["cat_Restaurant"], r["cat_restaurant"]) for r in stored.collect()} == {"a": (0, 1), "b": (1, 0)}


def test_second_snapshot_replaces_the_first(spark):
    first = releases.extract_city_snapshot(spark, root(), release="2025-12-17.0").count()
    second = releases.extract_city_snapshot(spark, root())
    assert spark.table("snapshot_nyc").count() == second.count() != first
