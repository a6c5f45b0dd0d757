"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before it
kept, and returns documents with their columns; the last one returns what the token files
hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from talentscope.llm.decontamination import without_contaminated
from talentscope.llm.mixing import mix_sources
from talentscope.llm.quality import THRESHOLD, score_quality, train_quality
from talentscope.llm.queries import table
from talentscope.llm.similarity import one_of_each
from talentscope.llm.storage import checkpoint_folder
from talentscope.llm.tokens import encode_documents


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs, model, "quality_score").where(f"quality_score >= {THRESHOLD}").drop("quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target weight."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix into coded files."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, tables_dir)
        path = f"{checkpoint_folder(docs)}/stage-{uuid.uuid4()}"
        result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
