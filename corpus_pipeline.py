"""From raw documents to training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetflow.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from facetflow.llm.queries import tokenizer_definition
from facetflow.llm.storage import Scratch
from facetflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus; texts that no language's model accepts go."""
    return language_id.drop_rejected(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 4-word shingles, at most 4 differing bits."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 token ids; none mixes documents.

    The executors still hold memory from the stages before, so workers remember fewer words.
    """
    return packing.pack(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=1, longest=2048, remembered=500_000)


STAGES = [
    ("language id", known_languages),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it wrote."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
