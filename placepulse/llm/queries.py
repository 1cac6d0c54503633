"""Named queries over a folder of corpus tables, one function ``(spark, folder)`` each.

The tables are ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import byte_bpe, decontaminate, license_scan, near_duplicates, neighbours, quality, sanitise, secret_scan, spans, toxicity, warc
from placepulse.sources.tables import read_table


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all web pages as WARC archives, then list what the archives hold."""
    archives = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(archives)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded text."""
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontaminate.find_benchmark_text(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base, every = F.col("base_secrets"), F.col("secrets")
    return found.select(
        "doc_id",
        spans.of_kind(base, "assign").alias("n_assign"),
        spans.of_kind(base, "access").alias("n_access"),
        spans.of_kind(base, "hex").alias("n_hex"),
        F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
        spans.listed(every).alias("spans"),
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that would reveal it."""
    found = sanitise.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    personal = F.col("personal")
    return found.select(
        "doc_id",
        spans.of_kind(personal, "email").alias("n_email"),
        spans.of_kind(personal, "ip").alias("n_ip"),
        spans.of_kind(personal, "card").alias("n_card"),
        spans.of_kind(personal, "phone").alias("n_phone"),
        F.sha2(spans.listed(personal).cast("binary"), 256).alias("base_sha256"),
        spans.listed(F.concat(personal, F.col("disclosing"))).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that saw no label of the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_on(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one of each to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, shingle_words=2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from rules that saw no label of the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_on(docs, read_table(spark, folder, "labels"))
    return quality.score_texts(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"
    )
