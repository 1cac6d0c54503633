"""Hand-worked cases for the decoding, feature, label and metric operators.

All rows here are made up for the tests; several are deliberately malformed.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse.operators import features as feat
from placepulse.operators import fitted, metrics
from placepulse.operators.releases import snapshot_diff, status_label
from placepulse.operators.setops import merge_cities
from placepulse.sources.decode import normalize_places

TEXT_COLUMNS = [
    "names", "categories", "websites", "socials", "emails", "phones", "brand", "addresses", "sources",
]
LABELLED_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("confidence", T.DoubleType())]
    + [T.StructField(f"base_{c}", T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("base_confidence", T.DoubleType()), T.StructField("label", T.IntegerType())]
)


def labelled_rows(spark, rows: list[dict]):
    """A labelled-pairs table from partial rows; missing values are null."""
    names = [f.name for f in LABELLED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LABELLED_SCHEMA)


def by_id(df, *cols):
    return {r["id"]: (tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]]) for r in df.collect()}


def test_bad_list_text_decodes_to_empty(spark):
    texts = [None, "", "[]", "null", "[oops", "['a']", '{"a":1}', '["a",1,null]', ' ["x"] ']
    df = labelled_rows(spark, [{"id": str(i), "websites": t} for i, t in enumerate(texts)])
    got = by_id(normalize_places(df).select("id", F.size("websites").alias("n")), "n")
    assert [got[str(i)] for i in range(len(texts))] == [0, 0, 0, 0, 0, 0, 0, 3, 1]


def test_category_state_and_primary(spark):
    texts = ["{}", None, '{"primary":null}', '{"primary":"bar"}', "[oops", '{"primary":"unknown"}']
    df = labelled_rows(spark, [{"id": str(i), "categories": t} for i, t in enumerate(texts)])
    state = by_id(normalize_places(df), "category_state")
    assert [state[str(i)] for i in range(6)] == ["no_key", "missing", "null_primary", "value", "missing", "value"]
    prim = by_id(feat.primary_category(feat.prepare_places(df)), "category_primary", "cat_is_unknown")
    assert [prim[str(i)] for i in range(6)] == [
        ("unknown", 1), ("unknown", 1), (None, 0), ("bar", 0), ("unknown", 1), ("unknown", 1),
    ]


def test_status_label_rules(spark):
    schema = "id string, operating_status string, confidence double"
    prev = spark.createDataFrame(
        [("gone", "open", 0.5), ("shut", "open", 0.5), ("nul", "open", 0.5), ("caps", "open", 0.5)], schema
    )
    curr = spark.createDataFrame(
        [("shut", "closed", 0.5), ("nul", None, 0.5), ("caps", "Closed", 0.5), ("fresh", "open", 0.5)], schema
    )
    got = by_id(status_label(snapshot_diff(prev, curr)), "label")
    assert got == {"gone": 0, "shut": 0, "nul": 1, "caps": 1, "fresh": 1}


def test_diff_keeps_current_else_previous(spark):
    schema = "id string, websites array<string>, confidence double"
    prev = spark.createDataFrame([("a", ["x"], 0.9), ("b", ["x"], 0.9)], schema)
    curr = spark.createDataFrame([("a", None, None), ("b", [], 0.2)], schema)
    d = snapshot_diff(prev, curr)
    got = by_id(d, "websites", "base_websites", "confidence", "in_current")
    assert got["a"] == (["x"], ["x"], None, 1)
    assert got["b"] == ([], ["x"], 0.2, 1)


def test_confidence_imputation_by_version(spark):
    df = labelled_rows(spark, [{"id": "a", "confidence": None, "base_confidence": 0.8},
                               {"id": "b", "confidence": float("nan"), "base_confidence": None}])
    rows = feat.impute_confidence(feat.prepare_places(df))
    v3 = by_id(feat.delta_features(rows, "confidence_v3"), "confidence_v3", "delta_confidence")
    v1 = by_id(feat.delta_features(rows, "confidence_v1"), "confidence_v1", "delta_confidence")
    assert v3["a"] == (0.8, 0.0) and v1["a"] == (0.0, pytest.approx(-0.8))
    assert v3["b"] == (0.0, 0.0) and v1["b"] == (0.0, 0.0)


def test_sources_msft_and_recency(spark):
    src = (
        '[{"dataset":"MSFT","update_time":"2026-01-05T00:00:00Z"},'
        '{"dataset":"microsoft_maps","update_time":"2025-02-04"},'
        '{"dataset":"Meta ","update_time":"bad"}]'
    )
    df = labelled_rows(spark, [{"id": "a", "sources": src}, {"id": "none", "sources": None},
                               {"id": "maps", "sources": '[{"dataset":"microsoft_maps"}]'}])
    rows = feat.source_recency(feat.source_features(feat.prepare_places(df)))
    got = by_id(rows, "num_sources", "source_has_msft", "days_since_latest_update",
                "days_since_oldest_update", "avg_days_since_update")
    assert got["a"] == (3, 1, 30, 365, 197.5)
    assert got["none"] == (0, 0, 9999, 9999, 9999.0)
    assert got["maps"][1] == 0
    stale = by_id(feat.staleness_features(rows), "log_days_since_update", "is_stale_2yr", "recency_bucket")
    assert stale["none"] == (pytest.approx(math.log(10000)), 1, 3)


def test_recency_bucket_edges(spark):
    ages = [0, 90, 91, 180, 181, 365, 366, 730, 731, -5]
    df = spark.createDataFrame([(str(a), a) for a in ages], "id string, days_since_latest_update int")
    got = by_id(feat.staleness_features(df), "recency_bucket", "is_stale_6mo")
    assert [got[str(a)][0] for a in ages] == [0, 0, 1, 1, 1, 1, 2, 2, 3, 0]
    assert [got[str(a)][1] for a in ages] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 0]


def test_contact_depth_counts_emails_not_phones(spark):
    schema = "id string, websites string, socials string, phones string, emails double"
    df = spark.createDataFrame([("a", '["w"]', '["s1","s2"]', '["1","2","3","4","5"]', 2.9)], schema)
    assert by_id(feat.contact_depth(feat.prepare_places(df)), "contact_depth") == {"a": 5}


def test_website_conflict_cases(spark):
    cases = [["http://www.a.com/", "https://a.com"], ["a.com", "A.com"], ["a.com", "a.com/x"], None, [None, "a"]]
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(cases)], "id string, websites array<string>")
    got = by_id(feat.website_conflict(df), "has_conflicting_websites")
    assert [got[str(i)] for i in range(len(cases))] == [0, 1, 1, 0, 0]


def test_brand_rules_by_version(spark):
    texts = ["{}", "[]", " null ", None, "null", "[oops"]
    df = labelled_rows(spark, [{"id": str(i), "brand": t} for i, t in enumerate(texts)])
    v3 = by_id(feat.brand_flag(df, 3), "is_brand")
    v1 = by_id(feat.brand_flag(df, 1), "is_brand")
    assert [v3[str(i)] for i in range(6)] == [1, 0, 0, 0, 0, 1]
    assert [v1[str(i)] for i in range(6)] == [1, 0, 1, 0, 0, 1]


def test_digital_congruence_cases(spark):
    social = ["facebook.com/Acme"]
    cases = [["https://www.acme.com/x"], ["HTTP://acme.com"], ["m.other.com"], [""], [], None]
    df = spark.createDataFrame(
        [(str(i), c, social) for i, c in enumerate(cases)], "id string, websites array<string>, socials array<string>"
    )
    got = by_id(feat.digital_congruence(df), "digital_congruence")
    assert [got[str(i)] for i in range(len(cases))] == [1, 0, 1, 1, 0, 0]


def test_churn_rate_median_fallback(spark):
    rows = [("a", 0 if i < 2 else 1) for i in range(10)]
    rows += [("b", 0 if i < 12 else 1) for i in range(20)]
    rows += [("c", 0) for _ in range(9)]
    rows += [(None, 1)]
    df = spark.createDataFrame(
        [(f"{c}{i}", c, lab) for i, (c, lab) in enumerate(rows)], "id string, category_primary string, label int"
    )
    out = fitted.category_churn_risk(df).select("category_primary", "category_churn_risk").distinct().collect()
    got = {r["category_primary"]: r["category_churn_risk"] for r in out}
    assert got["a"] == pytest.approx(0.2) and got["b"] == pytest.approx(0.6)
    assert got["c"] == pytest.approx(0.4) and got[None] == pytest.approx(0.4)


def test_top_categories_drop_unknown_after_ranking(spark):
    cats = ["unknown"] * 5 + ["a"] * 4 + ["b"] * 3 + ["c"] * 2
    df = spark.createDataFrame([(c,) for c in cats], "category_primary string")
    got = [(r["category"], r["rank"]) for r in fitted.top_categories(df, 3).orderBy("rank").collect()]
    assert got == [("a", 2), ("b", 3)]


def test_merge_prefers_earlier_city_then_hand_rows(spark):
    schema = "id string, label int, source_dataset string"
    nyc = spark.createDataFrame([("p", 1, "overture_nyc"), ("h", 0, "overture_nyc"), ("h", 1, "season2")], schema)
    sf = spark.createDataFrame([("p", 0, "overture_sf"), ("s", 1, "overture_sf")], schema)
    got = by_id(merge_cities([nyc, sf]), "label", "source_dataset")
    assert got == {"p": (1, "overture_nyc"), "h": (1, "season2"), "s": (1, "overture_sf")}


def test_activity_scores_and_ghosts(spark):
    df = spark.createDataFrame([("a", 3, 0), ("b", 2, 0), ("c", 3, 8)], "id string, source_count int, mobility_intensity bigint")
    got = by_id(feat.activity_scores(df), "is_ghost_candidate", "mobility_score")
    assert got == {"a": (1, 0.0), "b": (0, 0.0), "c": (0, 2.0)}


def scored(spark, opens, preds, probs=None, version=3, model="m"):
    probs = probs or [0.5] * len(opens)
    rows = [(str(i), version, model, 0, o, p, y) for i, (o, y, p) in enumerate(zip(opens, preds, probs))]
    return spark.createDataFrame(rows, "id string, version int, model string, fold int, open int, p_open double, prediction int")


def test_classification_metric_examples(spark):
    got = metrics.classification_metrics(scored(spark, [0, 0, 0, 1, 1], [0, 0, 1, 1, 0]), ["model"]).first()
    assert got["closed_precision"] == pytest.approx(2 / 3) and got["closed_recall"] == pytest.approx(2 / 3)
    assert got["balanced_accuracy"] == pytest.approx(7 / 12) and got["macro_f1"] == pytest.approx(7 / 12)
    one_class = metrics.classification_metrics(scored(spark, [1, 1, 1, 1], [1, 1, 1, 0]), ["model"]).first()
    assert one_class["balanced_accuracy"] == pytest.approx(0.75)


def test_roc_auc_ties_count_half(spark):
    df = scored(spark, [0, 0, 1, 1], [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert metrics.roc_auc(df, ["model"]).first()["roc_auc"] == pytest.approx(0.875)
    single = scored(spark, [1, 1], [1, 1], [0.3, 0.4])
    assert metrics.roc_auc(single, ["model"]).first()["roc_auc"] is None


def test_refinement_cut_off(spark):
    df = scored(spark, [1, 1, 0, 0], [0, 0, 1, 0], [0.05, 0.1, 0.95, 0.2])
    kept = sorted(r["id"] for r in metrics.refine_labels(df).collect())
    assert kept == ["1", "3"]


def test_segment_needs_more_than_thirty_rows(spark):
    n = 61
    rows = [(str(i), 3, "m", 0, 1, 0.9, 1, 1 if i < 30 else 0, 0.1) for i in range(n)]
    df = spark.createDataFrame(
        rows, "id string, version int, model string, fold int, open int, p_open double, prediction int, "
        "is_brand int, category_churn_risk double"
    )
    got = metrics.brand_gap(df, ["version", "model"]).first()
    assert got["brand_rows"] == 30 and got["brand_balanced_accuracy"] is None
    assert got["nonbrand_rows"] == 31 and got["nonbrand_balanced_accuracy"] == pytest.approx(1.0)
    assert got["gap"] is None and got["significant"] is None
