"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Filters are fitted on their own input and preserve
its schema. Null texts and texts without letters are dropped no later than the language stage, and
duplicate rows no later than the deduplication stage. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from partpulse.llm.language import filter_by_language
from partpulse.llm.near_duplicates import drop_near_duplicates
from partpulse.llm.quality import filter_by_quality
from partpulse.llm.queries import (
    language_model,
    packing_plan,
    quality_model,
    read_table,
)
from partpulse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    return filter_by_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus languages."""
    return filter_by_language(docs, language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
