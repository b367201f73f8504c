"""Read and write token ids in a compact binary format that can be decoded with NumPy alone.

Each id is replaced by its frequency rank in the corpus, most frequent first, so most fit in one byte. Ranks are
encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes each, plus a separate control
byte for the lengths of every four ranks. All numbers are little-endian. An output directory contains:

``ranks.u32``
    The token id for each rank, as 32-bit integers.
``tokens-NNNNNN.svb``
    Blocks of documents sorted by ``doc_id``. A block is a ``HEADER_DTYPE`` record, one ``ENTRY_DTYPE`` record per
    document, the control bytes and the data bytes. Every document is padded to a multiple of four ranks.
``blocks.parquet``
    The block index, with each block's location and checksum. It is written last and marks the output as complete.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_batches,
    to_list_array,
    lengths_to_offsets,
)
from highground.llm.ordering import compute_range_partitions
from highground.llm.tokenizing import BroadcastTokenizer
from highground.operators.staging import StagingScope, get_shuffle_partitions
from highground.sources.workspace import count_paths, qualify_path

Batches = Iterator[pa.RecordBatch]

MAGIC = b"SVB1"
HEADER_DTYPE = np.dtype([("magic", "S4"), ("n_documents", "<u4"), ("start", "<i8")])
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
BLOCK_INDEX_SCHEMA = "file string, offset bigint, n_bytes bigint, crc32 bigint, start bigint, first_doc_id bigint"

# Lookup tables by control byte: the byte lengths of its four values, and which of their 16 bytes are stored.
VALUE_BYTE_LENGTHS = ((np.arange(256)[:, None] >> (0, 2, 4, 6)) & 3) + 1
STORED_BYTE_MASKS = (np.arange(4) < VALUE_BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes. The value count must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    return control, values.view(np.uint8).compress(
        STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack`, using a lookup table to position the data bytes of each control byte."""
    value_bytes = np.zeros(16 * len(control), np.uint8)
    value_bytes[np.flatnonzero(STORED_BYTE_MASKS.take(control, axis=0))] = data
    return value_bytes.view("<u4")


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int = 0,
    files: int | None = None,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write all documents in ascending ``doc_id`` order.

    A null text is treated as empty, so it contains only the end id. Null ids sort first, rows with the same id are
    ordered by content, and duplicate rows are kept. Other columns are ignored. Empty input produces a directory
    with no blocks. Task retries are idempotent, and a file becomes visible only once it is fully written.

    Args:
        directory: A location all executors can access through PyArrow. It must not already contain complete output.
        files: Maximum number of files, balanced by token count. Defaults to the session's shuffle partition count.
    """
    spark = documents.sparkSession
    directory = qualify_path(spark, directory)
    if count_paths(spark, f"{directory}/blocks.parquet/_SUCCESS"):
        raise FileExistsError(f"{directory} already holds token files")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    if not 0 <= end_id < tokenizer.n_ids:
        raise ValueError(f"the tokenizer has no id {end_id}")
    with StagingScope() as staging:
        encoded_df = staging.stage(
            "ids", _encode_documents(documents, tokenizer, end_id)
        )
        ranked_ids = _rank_ids_by_frequency(
            encoded_df, tokenizer.id_type, tokenizer.n_ids
        )
        fs, path = _open(directory)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/ranks.u32") as ranks_file:
            ranks_file.write(ranked_ids.tobytes())

        partitions = compute_range_partitions(
            encoded_df,
            F.col("doc_id"),
            files or get_shuffle_partitions(documents),
            weight="n_tokens",
        )
        sorted_df = (
            _pack_documents(encoded_df, tokenizer.id_type, ranked_ids)
            .withColumn("file", partitions.number_of(F.col("doc_id")))
            .repartitionById(partitions.count, "file")
            .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
        )
        block_index = sorted_df.mapInArrow(
            lambda batches: _write_file(batches, directory, partitions.weight_before),
            BLOCK_INDEX_SCHEMA,
        )
        block_index.write.parquet(f"{directory}/blocks.parquet", mode="append")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the documents in a token file directory. A corrupt block raises an error.

    Returns:
        ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``ids``, and ``ids_crc32``
        (the checksum of the ids as unsigned 32-bit integers).
    """
    return _read(spark, directory, with_ids=True)


def read_token_checksums(spark: SparkSession, directory: str) -> DataFrame:
    """Like :func:`read_token_files`, but drop the decoded ``ids`` inside each task."""
    return _read(spark, directory, with_ids=False)


def decode_block(block: bytes, ranked_ids: np.ndarray) -> pa.RecordBatch:
    """Decode one block into rows of :func:`read_token_files`, given the contents of ``ranks.u32``."""
    header = np.frombuffer(block, HEADER_DTYPE, 1)[0]
    if header["magic"] != MAGIC:
        raise ValueError("not a block of token ids")
    entries = np.frombuffer(
        block, ENTRY_DTYPE, header["n_documents"], HEADER_DTYPE.itemsize
    )
    lengths = entries["n_tokens"].astype(np.int64)
    is_token, control_offsets = _compute_padding(lengths)
    payload = np.frombuffer(
        block, np.uint8, offset=HEADER_DTYPE.itemsize + entries.nbytes
    )
    ids = ranked_ids.take(
        unpack(payload[: control_offsets[-1]], payload[control_offsets[-1] :])[is_token]
    )
    offsets = lengths_to_offsets(lengths)
    columns = {
        "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
        "start": header["start"] + offsets[:-1],
        "n_tokens": lengths,
        "ids_crc32": pa.array(
            [zlib.crc32(ids[low:high]) for low, high in zip(offsets, offsets[1:])],
            pa.int64(),
        ),
        "ids": to_list_array(ids.view(np.int32), offsets),
    }
    return pa.record_batch(columns)


def _encode_documents(
    documents: DataFrame, tokenizer: BroadcastTokenizer, end_id: int
) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    texts = documents.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)")
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _rank_ids_by_frequency(
    encoded_df: DataFrame, id_type: np.dtype, n_ids: int
) -> np.ndarray:
    """Return all vocabulary ids sorted by descending frequency, breaking ties by id."""

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(id_type), minlength=n_ids
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = encoded_df.select("ids").mapInArrow(
        count_ids, "id bigint, n bigint"
    )
    counts = np.zeros(n_ids, np.int64)
    for token_id, n in partial_counts.groupBy("id").sum("n").collect():
        counts[token_id] = n
    return np.argsort(-counts, kind="stable").astype("<u4")


def _pack_documents(
    encoded_df: DataFrame, id_type: np.dtype, ranked_ids: np.ndarray
) -> DataFrame:
    """Pack each document before the shuffle, so that no more data is shuffled than the files will contain."""
    id_to_rank = np.argsort(ranked_ids).astype("<u4")

    def pack_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            is_token, control_offsets = _compute_padding(batch["n_tokens"].to_numpy())
            ranks = np.zeros(len(is_token), "<u4")
            ranks[is_token] = id_to_rank.take(
                get_bytes_and_offsets(batch["ids"])[0].view(id_type)
            )
            control, data = pack(ranks)
            data_offsets = lengths_to_offsets(
                VALUE_BYTE_LENGTHS.sum(axis=1).take(control)
            )[control_offsets]
            batch = batch.drop_columns("ids").append_column(
                "control", to_binary_array(control, control_offsets)
            )
            yield batch.append_column("data", to_binary_array(data, data_offsets))

    return encoded_df.mapInArrow(
        pack_batches, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )


def _compute_padding(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token mask and control byte offsets for documents padded to a multiple of four tokens."""
    run_lengths = np.stack([lengths, -lengths % 4], axis=1).ravel()
    return np.repeat(
        np.tile([True, False], len(lengths)), run_lengths
    ), lengths_to_offsets((lengths + 3) // 4)


def _write_file(batches: Batches, directory: str, start_offsets: list[int]) -> Batches:
    slices = slice_batches(batches, "data")
    first_batch = next(slices, None)
    if first_batch is None:
        return
    file_number = first_batch["file"][0].as_py()
    file_name = f"tokens-{file_number:06d}.svb"
    start = start_offsets[file_number]
    index_rows = []
    fs, path = _open(directory)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], slices):
            block = _serialise_block(batch, start)
            index_rows.append(
                (
                    file_name,
                    file.tell(),
                    len(block),
                    zlib.crc32(block),
                    start,
                    batch["doc_id"][0].as_py(),
                )
            )
            file.write(block)
            start += int(batch["n_tokens"].to_numpy().sum())
    fs.move(temp_path, f"{path}/{file_name}")
    file_names, *int_columns = zip(*index_rows)
    columns = [
        pa.array(file_names),
        *(pa.array(column, pa.int64()) for column in int_columns),
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in BLOCK_INDEX_SCHEMA.split(", ")]
    )


def _serialise_block(batch: pa.RecordBatch, start: int) -> bytes:
    entries = np.zeros(len(batch), ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = batch["n_tokens"].to_numpy()
    header = np.array((MAGIC, len(batch), start), HEADER_DTYPE)
    parts = (
        header,
        entries,
        get_bytes_and_offsets(batch["control"])[0],
        get_bytes_and_offsets(batch["data"])[0],
    )
    return b"".join(part.tobytes() for part in parts)


def _read(spark: SparkSession, directory: str, with_ids: bool) -> DataFrame:
    directory = qualify_path(spark, directory)

    def decode_blocks(batches: Batches) -> Batches:
        fs, path = _open(directory)
        with fs.open_input_file(f"{path}/ranks.u32") as ranks_file:
            ranked_ids = np.frombuffer(ranks_file.read(), "<u4")
        for index_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{index_row['file']}") as file:
                block = file.read_at(index_row["n_bytes"], index_row["offset"])
            if zlib.crc32(block) != index_row["crc32"]:
                raise ValueError(
                    f"{index_row['file']} is damaged in the block at byte {index_row['offset']}"
                )
            documents = decode_block(block, ranked_ids)
            yield documents if with_ids else documents.drop_columns("ids")

    # Deduplicate the block index: a job interrupted while writing it and then rerun lists some blocks twice.
    block_index = spark.read.schema(BLOCK_INDEX_SCHEMA).parquet(
        f"{directory}/blocks.parquet"
    )
    block_index = block_index.repartition(
        get_shuffle_partitions(block_index), "start"
    ).distinct()
    base_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return block_index.mapInArrow(
        decode_blocks, f"{base_schema}, ids array<int>" if with_ids else base_schema
    )


def _open(directory: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which isn't percent-encoded, to a PyArrow file system and path."""
    if directory.startswith("file:"):
        return FileSystem.from_uri(re.sub("^file:/+", "/", directory))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", directory))
