"""Queries that apply the corpus operators to the tables in an input directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from partpulse.llm import bpe
from partpulse.llm.boosting import BoostedTrees
from partpulse.llm.chunks import get_tokenizer_path
from partpulse.llm.extraction import extract_text, fit_weights
from partpulse.llm.language import LanguageModel, fit_languages, identify_languages
from partpulse.llm.near_duplicates import near_duplicate_groups
from partpulse.llm.neighbours import build_index
from partpulse.llm.packing import split_into_pieces, pack_sequences
from partpulse.llm.quality import THRESHOLD, fit_quality, score_quality
from partpulse.llm.sharding import assign_shards
from partpulse.llm.warc import write_archive
from partpulse.settings import DEFAULTS
from partpulse.sources.scratch import new_scratch_path

SHARDS = 40
# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16
QUERY_SPACING = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the records back through the index and return their metadata.

    Without ``archive_dir``, the archive is temporary and lasts only as long as the application.
    """
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(
        pages, archive_dir or new_scratch_path(spark, "archive"), DEFAULTS.run_time
    )
    return archive.read(archive.captures(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of ``QUERY_SPACING``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, holding out 20% from training."""
    documents = read_table(spark, data_dir, "documents")
    return identify_languages(documents, language_model(documents)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_spans").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of similar byte size, clustered by language, size and line length.

    Duplicate texts in the same language are adjacent, and are separated only at shard boundaries.
    """
    doc_stats = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        f"bigint(coalesce(octet_length(text), 0)) + {ROW_OVERHEAD_BYTES} AS size",
        r"size DIV (octet_length(text) - octet_length(replace(text, '\n')) + 1) AS line_bytes",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    dimensions = ["lang", "size", "line_bytes"]
    tie_break = ["size", "text_crc32", "doc_id"]
    return assign_shards(doc_stats, dimensions, SHARDS, "size", tie_break).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out 25% from training."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model(documents: DataFrame) -> LanguageModel:
    return fit_languages(documents.filter(~_is_language_holdout()))


def quality_model(documents: DataFrame, labels: DataFrame) -> BoostedTrees:
    return fit_quality(documents, labels.filter(~_is_quality_holdout()))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Split documents into pieces and pack them, replacing the token ids with a checksum."""
    pieces = split_into_pieces(documents, get_tokenizer_path("byte_bpe_50k.json"))
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_language_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def _is_quality_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")
