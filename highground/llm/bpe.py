"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of vocabulary pieces.

Words repeat across a corpus, so Spark splits the texts, each distinct word is encoded once, and a join attaches the
ids to every occurrence. Both joins are broadcast joins, so a document's rows stay contiguous and ordered, and are
reassembled within their partition. Only word counts are shuffled, never texts or ids.

The lookup table holds the most frequent words that fit the session's broadcast threshold. Each task keeps its own
cache for the rare words that the join leaves unmatched, most of which occur only once in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers import Tokenizer

from highground.functions.sql import named_exprs
from highground.llm.arrays import slice_batches, to_list_array, lengths_to_offsets
from highground.llm.text import split_words
from highground.llm.tokenizing import BroadcastTokenizer
from highground.operators.staging import (
    StagingScope,
    can_broadcast,
    get_shuffle_partitions,
    stage_as_table,
)
from highground.session import with_defaults

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 50_000
PASSTHROUGH_PREFIX = "kept_"
# Spark checks an Arrow batch's size after every row unless the byte limit has this value. The row limit is enough
# for single words and pieces, so a job that only encodes or decodes runs much faster with this setting.
SMALL_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
# A word has at most one id per byte, except for the few characters that expand under normalisation.
ENTRY_BYTES_EXPR = "48L + 5 * octet_length(word)"
WHITESPACE_PROBE_TEXT = " One  two,\tthree's\n\n4\r\x0b\x0cé "


def build_word_lookup(documents: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Build a ``word`` to ``ids`` lookup of the most frequent repeated words that fit the broadcast threshold."""

    def encode_word_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word"):
            yield batch.append_column("ids", _encode_words(batch["word"], tokenizer))

    word_counts = (
        documents.selectExpr(f"explode({split_words('text')}) AS word")
        .groupBy("word")
        .count()
    )
    with StagingScope() as staging:
        repeated_words = word_counts.filter("count > 1").selectExpr(
            "word", "floor(8 * log2(count)) AS tier"
        )
        repeated_words = staging.stage("words", repeated_words)
        # Safe to collect: there are at most 512 frequency tiers.
        tiers = (
            repeated_words.groupBy("tier")
            .agg(*named_exprs(size=f"sum({ENTRY_BYTES_EXPR})"))
            .collect()
        )
        selected_tiers, total_bytes = [], 0
        for tier in sorted(tiers, reverse=True):
            total_bytes += tier.size
            if can_broadcast(documents, total_bytes):
                selected_tiers.append(tier.tier)
        words = repeated_words.filter(F.col("tier").isin(selected_tiers)).select("word")
        repartitioned = words.repartition(
            min(
                get_shuffle_partitions(words),
                words.sparkSession.sparkContext.defaultParallelism,
            )
        )
        return stage_as_table(
            repartitioned.mapInArrow(encode_word_batches, "word string, ids array<int>")
        )


def encode(
    documents: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the token ``ids`` of its full ``text``, matching the tokenizer's output.

    No special tokens are added. A text that is null or has no words yields no ids. Each input row yields one output
    row, including duplicates and regardless of its ``keep`` values. Other columns are ignored, and empty input
    yields no rows. Raises ``ValueError`` if the tokenizer's ids depend on the whitespace between words.
    """
    _validate_word_level_tokenizer(Tokenizer.from_file(tokenizer_path))
    tokenizer = BroadcastTokenizer(
        documents.sparkSession, tokenizer_path, remembered=ROWS_PER_BATCH
    )

    def assemble_ids(batches: Batches) -> Batches:
        for words, offsets in _rebatch_by_document(batches):
            is_rare = words["rare_word"].is_valid().to_numpy(zero_copy_only=False)
            rare_ids = _encode_words(words["rare_word"].drop_null(), tokenizer)
            take_indices = np.where(
                is_rare, len(words) + np.cumsum(is_rare) - 1, np.arange(len(words))
            )
            ids = pa.concat_arrays([words["ids"].cast(rare_ids.type), rare_ids]).take(
                take_indices
            )
            id_offsets = lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
            yield _attach_passthrough_columns(
                words, offsets, to_list_array(ids.flatten(), id_offsets[offsets])
            )

    words = _explode_with_position(documents, keep, F.expr(split_words("text")), "word")
    joined = words.join(
        build_word_lookup(documents, tokenizer).hint("broadcast"), "word", "left"
    )
    joined = joined.selectExpr(
        "* EXCEPT (word)", "IF(ids IS NULL, word, NULL) AS rare_word"
    )
    return _reassemble_documents(
        joined, assemble_ids, keep, StructField("ids", ArrayType(IntegerType()))
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``text`` of its ``ids``, matching the tokenizer's ``decode``.

    Special tokens are kept in the text. Null and unknown ids are skipped, and a null or empty list yields an empty
    string. Rows are handled as in :func:`encode`. If the tokenizer file has no decoder, pieces are joined with spaces.
    """
    spark = encoded.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoder = tokenizer.decoder

    def assemble_text(batches: Batches) -> Batches:
        for tokens, offsets in _rebatch_by_document(batches):
            piece_offsets = lengths_to_offsets(
                tokens["piece"].is_valid().to_numpy(zero_copy_only=False)
            )
            pieces = to_list_array(tokens["piece"].drop_null(), piece_offsets[offsets])
            if decoder is None:
                yield _attach_passthrough_columns(
                    tokens, offsets, pc.binary_join(pieces, " ")
                )
            else:
                yield _attach_passthrough_columns(
                    tokens,
                    offsets,
                    pa.array(map(decoder.decode, pieces.to_pylist()), pa.string()),
                )

    # Safe to broadcast: the size of this table is bounded by the tokenizer file.
    vocabulary = tokenizer.get_vocab()
    pieces = spark.createDataFrame(
        pa.table(
            {"piece": [*vocabulary], "id": pa.array(vocabulary.values(), pa.int32())}
        )
    )
    joined = _explode_with_position(encoded, keep, F.col("ids"), "id").join(
        pieces.hint("broadcast"), "id", "left"
    )
    return _reassemble_documents(
        joined.drop("id"), assemble_text, keep, StructField("text", StringType())
    )


def compute_round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each row, and return digests for comparison with another implementation.

    Returns:
        ``doc_id``, ``n_tokens``, ``ids_sha256`` of the space-separated decimal ids, and ``decoded_sha256``.
    """
    encoded = encode(documents, tokenizer_path).selectExpr(
        "*",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
    )
    decoded = decode(encoded, tokenizer_path, keep=("doc_id", "n_tokens", "ids_sha256"))
    with with_defaults(documents.sparkSession, SMALL_ROW_SETTINGS):
        return stage_as_table(
            decoded.selectExpr("* EXCEPT (text)", "sha2(text, 256) AS decoded_sha256")
        )


def _validate_word_level_tokenizer(tokenizer: Tokenizer) -> None:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (WHITESPACE_PROBE_TEXT, *WHITESPACE_PROBE_TEXT.split())
    )
    if full_text_ids != [
        token_id for word_ids in per_word_ids for token_id in word_ids
    ]:
        raise ValueError(
            "this tokenizer encodes white space, so its ids can't be looked up word by word"
        )


def _encode_words(words: pa.Array, tokenizer: BroadcastTokenizer) -> pa.Array:
    ids, offsets = tokenizer.encode_pieces(words)
    return to_list_array(ids.astype(np.int32), offsets)


def _explode_with_position(
    df: DataFrame, keep: Sequence[str], array_col: Column, output_col: str
) -> DataFrame:
    """Outer-explode an array to one row per element. Only the row at position 0 carries the ``keep`` columns.

    They are passed as flat, numbered columns, which Spark converts to Arrow several times faster than a struct.
    """
    passthrough_cols = [f"{PASSTHROUGH_PREFIX}{index}" for index in range(len(keep))]
    exploded = df.select(*keep, F.posexplode_outer(array_col)).toDF(
        *passthrough_cols, "position", output_col
    )
    first_row_exprs = (
        f"IF(position > 0, NULL, {column}) AS {column}" for column in passthrough_cols
    )
    return exploded.selectExpr(
        *first_row_exprs, "coalesce(position, 0) AS position", output_col
    )


def _rebatch_by_document(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch position-ordered rows on document boundaries, yielding each batch with its document offsets."""
    buffered: list[pa.RecordBatch] = []
    n_buffered_rows = 0
    for batch in batches:
        starts = (
            np.flatnonzero(batch["position"].to_numpy() == 0)
            if n_buffered_rows >= ROWS_PER_BATCH
            else ()
        )
        if len(starts):
            yield _concat_with_offsets([*buffered, batch.slice(0, starts[0])])
            buffered = []
            n_buffered_rows = 0
            batch = batch.slice(starts[0])
        buffered.append(batch)
        n_buffered_rows += len(batch)
    if n_buffered_rows:
        yield _concat_with_offsets(buffered)


def _concat_with_offsets(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    combined = pa.concat_batches(batches)
    positions = combined["position"].to_numpy()
    if not np.all((positions == 0) | (np.diff(positions, prepend=-1) == 1)):
        raise RuntimeError("the join has changed the order of a document's rows")
    return combined, np.append(np.flatnonzero(positions == 0), len(combined))


def _attach_passthrough_columns(
    batch: pa.RecordBatch, offsets: np.ndarray, values: pa.Array
) -> pa.RecordBatch:
    passthrough = batch.select(
        [name for name in batch.column_names if name.startswith(PASSTHROUGH_PREFIX)]
    )
    return passthrough.take(offsets[:-1]).append_column("value", values)


def _reassemble_documents(
    df: DataFrame,
    assemble_fn: Callable[[Batches], Batches],
    keep: Sequence[str],
    output_field: StructField,
) -> DataFrame:
    passthrough_fields = [
        field for field in df.schema if field.name.startswith(PASSTHROUGH_PREFIX)
    ]
    return df.mapInArrow(
        assemble_fn,
        StructType([*passthrough_fields, StructField("value", output_field.dataType)]),
    ).toDF(*keep, output_field.name)
