"""Ready-made jobs ``(spark, tables_dir) -> DataFrame`` over the ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm import decontamination, exact_dedup, filter_audit, language_id, near_dedup, packing, personal_data, secret_scan, source_audit, span_dedup, string_dedup, token_files, toxicity
from facetflow.session import workspace
from facetflow.sources.tables import read_table


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=4, max_distance=4)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The row that stays for every document, equal texts compared without white space."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def repeats_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and checksum of every document without the passages that earlier documents have."""
    kept = span_dedup.remove_repeats(read_table(spark, tables, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    path = f"{workspace(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, tables, "documents"), tokenizer_definition("word_bpe_49k.json"), 2, path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer_definition("byte_bpe_50k.json"), 1, 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, their checksum, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(secret_scan.of_kind(F.col("secrets"), k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(known), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data_found(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of the known kinds, their checksum, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    known = F.filter("entities", lambda s: s["kind"] != "context")
    counts = [F.size(secret_scan.of_kind(F.col("entities"), k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(known), 256).alias("base_sha256"), secret_scan.listed(F.col("entities")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    docs, held_out = read_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentence")


def languages_found(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out."""
    docs, held_out = read_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    languages = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs, languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected", "bits")


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their frequent terms, and in which."""
    return source_audit.source_divergence(read_table(spark, tables, "documents"), least=30, ranks=50)


def filter_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """What each filter removes in every order of the filters, and which labelled documents go."""
    return filter_audit.filter_interactions(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Byte counts and checksum of every document without the strings that earlier documents have."""
    kept = string_dedup.remove_repeated_strings(read_table(spark, tables, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
