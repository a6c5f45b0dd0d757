"""Corpus jobs over a folder of tables: documents, pages, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    mixing,
    personal_data,
    personal_examples,
    quality,
    similarity,
    substrings,
    suffixes,
    tokens,
    toxicity,
    webpages,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written in the coded file format and read back."""
    return tokens.encode_documents(table(spark, tables_dir, "documents"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(table(spark, tables_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    return suffixes.string_removals(table(spark, tables_dir, "documents"))


def remove_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without word windows of earlier documents."""
    return substrings.window_removals(table(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return webpages.extract_main_text(table(spark, tables_dir, "pages"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by three quarters."""
    return similarity.similar_documents(table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity.toxicity_of_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return quality.quality_of_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mixing.words_taken(table(spark, tables_dir, "documents"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in every order of the chain, per language."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, found by patterns and by a tagger of word shapes."""
    examples = personal_examples.labelled_examples(spark)
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"), examples)
