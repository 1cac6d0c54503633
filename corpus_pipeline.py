"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import byte_bpe, decontaminate, near_duplicates, secret_scan, toxicity
from placepulse.sources.sinks import stage_table
from placepulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit_on(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic_texts(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near-duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    repeated = stage_table(spark, groups.where("not kept").select("doc_id"), "repeated-documents")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontaminate.find_benchmark_text(docs, benchmark).where("contaminated").select("doc_id")
    contaminated = stage_table(spark, found.distinct(), "contaminated-documents")
    return docs.join(contaminated, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by marks."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, sf_dir), name)
    return docs
