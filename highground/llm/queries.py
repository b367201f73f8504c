"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads the tables in :mod:`highground.llm.corpus`.

Jobs that write files require ``output`` to be a new directory, and default to a new directory under
``spark.checkpoint.dir``. Tokenizers are loaded from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.llm import bpe, quality
from highground.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_documents,
    read_pages,
    resolve_tokenizer_path,
)
from highground.llm.extraction import extract_main_text
from highground.llm.mixing import plan_mix
from highground.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicate_groups,
)
from highground.llm.sharding import assign_shards, write_shards
from highground.llm.token_files import read_token_checksums, write_token_files
from highground.sources.workspace import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled, with source weights cycling 5, 2, 1 and at most three copies.

    Columns: doc_id, size, source_size, target, taken, source, copies.
    """
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def ranked_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the byte-level token ids of all documents to binary files, and return per-document offsets and checksums.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    output_dir = output or new_temp_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    return read_token_checksums(spark, output_dir)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), NearDuplicateConfig(shingle_words=2)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, adverts and comments.

    Columns: page_id, url, text, n_chars.
    """
    return extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output: str | None = None
) -> DataFrame:
    """Write documents to shards of equal row count, clustered by language, source and length; return the assignments.

    Columns: doc_id, size (UTF-8 bytes plus one), text_crc32, law (balancing criterion), shard, slot, grown_shard
    (null, because adding a shard would move every boundary), curve_index.
    """
    sharded = assign_shards(
        read_documents(spark, data_dir), SHARD_DIMENSIONS, shards, size="n_chars"
    )
    return write_shards(sharded, output or new_temp_path(spark, "shards")).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of each document's word-level BPE token ids and of the decoded text.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return bpe.compute_round_trip_digests(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, distances from its language's reference profile, and ``kept`` flag.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, class_distance,
    word_distance.
    """
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(
        read_documents(spark, data_dir).select("doc_id", "lang", "text")
    )
    return assessed.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )
