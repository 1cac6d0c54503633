"""Stages of the corpus pipeline on small tables with odd rows, and their decisions."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, predicted int, secrets string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and benchmark items; "grr" and "bah" stand in for insults."""
    root = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i < 200)) for i in range(1000)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(root / "labels.parquet"))
    items = [("q1", " ".join(f"item{i}" for i in range(14)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def documents(spark, texts):
    rows = [(i, t, "en", None, len(t or ""), 0.5, 1, "kept") for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def invented(chance, words=30):
    """Random words, spelt with letters for digits."""
    digits = str.maketrans("0123456789", "abcdefghij")
    return " ".join(str(i).translate(digits) for i in chance.integers(0, 4000, words))


def texts_of(docs):
    return in_order((r["doc_id"], r["text"]) for r in docs.collect())


def in_order(rows):
    return sorted(rows, key=str)


def test_toxic_rows_go_and_all_others_stay_whole(spark, folder):
    chance = np.random.default_rng(1)
    plain = [(i, invented(chance) + (" grr bah" if i < 200 else "")) for i in range(1000)]
    odd = [(None, None), (3000, ""), (3001, "calm"), (3001, "calm"), (3002, "grr bah"), (None, "grr bah"), (None, "calm")]
    docs = documents(spark, plain + odd)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts_of(kept) == in_order((i, t) for i, t in plain[200:] + odd if "grr" not in (t or ""))
    assert {(r["score"], r["predicted"], r["secrets"]) for r in kept.collect()} == {(0.5, 1, "kept")}
    # Rows are dropped where they are read, so texts are not moved.
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_other_stages_on_odd_rows(spark, folder):
    copy = " ".join(f"w{i}" for i in range(40))
    item = " ".join(f"item{i}" for i in range(14))
    # A made-up credential.
    rows = [(1, copy), (2, copy.upper()), (3, f"see {item}"), (4, None), (5, ""), (None, copy), (6, "password = hunter22x")]
    docs = documents(spark, rows)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert texts_of(single) == in_order((i, t) for i, t in rows if i != 2)
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, folder)
    assert texts_of(clean) == in_order((i, t) for i, t in rows if i != 3)
    safe = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert safe.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in safe.collect()}[6] == "[ASSIGN]"
    assert {r["secrets"] for r in safe.collect()} == {"kept"}
    assert corpus_pipeline.encode(spark, docs, folder).count() == len(rows)


def test_empty_tables_pass_all_stages(spark, folder):
    docs = documents(spark, [(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
