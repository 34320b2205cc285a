"""On-disk storage for token ids, entropy-coded in independent blocks that can be decoded in parallel.

A store is a folder containing:

- `frequencies.bin`: the global rANS table, computed over the whole corpus, with one 32-bit frequency per id.
- `part-NNNNNNN.rans`: blocks of whole documents. Files and blocks are sorted by ascending `doc_id`.
- `checkpoints/`: a Parquet index of each block's file, byte range, first and last document ids, and `start`, the
  number of preceding tokens. It is written last, so its presence marks the store as complete.

A block consists of `_HEADER`, the document ids (64 bits each), their token counts (32), the lane states (64) and
the code words (32), followed by a CRC-32 of all preceding bytes. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cartlake.llm.arrays import (
    Batches,
    to_binary_array,
    list_offsets,
    lengths_to_offsets,
    raw_bytes,
    slice_batches,
)
from cartlake.llm.binary_files import create_output_folder, open_file, publishing
from cartlake.llm.rans import FrequencyTable
from cartlake.llm.steps import share, append_to_working_table, select_texts
from cartlake.llm.tokenizing import TextEncoder
from cartlake.operators.ordered import scan_in_order
from cartlake.session import get_shuffle_partitions
from cartlake.sources import files, scratch

BLOCK_TOKENS = 2**20

# Magic, frequency table CRC-32, token id CRC-32, then counts of documents, non-null doc ids, lanes and code words.
_HEADER = "<8s6I"
_MAGIC = b"TOKRANS1"
_BLOCK_INDEX_SCHEMA = "file STRING, offset BIGINT, size BIGINT, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT"


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write a new token store.

    A null or empty text is stored as just `end_id`, and a text longer than a block produces an oversized block.
    Rows with a null id sort first. Rows with duplicate ids are all stored, ordered by a hash of their tokens.
    Empty input produces a valid, empty store.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    vocabulary_size = max(encoder.vocabulary_size, end_id + 1)
    token_dtype = np.min_scalar_type(vocabulary_size - 1)
    with scratch.scope(spark):
        tokens = append_to_working_table(
            _tokenize_and_pack(docs, encoder, end_id, token_dtype)
        )
        frequency_table = FrequencyTable.from_counts(
            _count_tokens(tokens, vocabulary_size, token_dtype)
        )
        with publishing(f"{folder}/frequencies.bin") as frequency_file:
            frequency_file.write(frequency_table.to_bytes())

        def write_partition(batches: Batches) -> Batches:
            blocks = _rebatch_into_blocks(batches, block_tokens * token_dtype.itemsize)
            if (first_block := next(blocks, None)) is None:
                return
            file_name = f"part-{TaskContext.get().partitionId():07d}.rans"
            offset = 0
            with publishing(f"{folder}/{file_name}") as part_file:
                for block in chain([first_block], blocks):
                    data, byte_offsets = raw_bytes(block["ids"])
                    token_ids, doc_ids = data.view(token_dtype), block["doc_id"]
                    size = part_file.write(
                        _encode_block(
                            frequency_table,
                            doc_ids,
                            np.diff(byte_offsets) // token_dtype.itemsize,
                            token_ids,
                        )
                    )
                    location = {"file": [file_name], "offset": [offset], "size": [size]}
                    stats = {
                        "first_doc_id": doc_ids[:1],
                        "last_doc_id": doc_ids[-1:],
                        "n_tokens": [len(token_ids)],
                    }
                    yield pa.record_batch(location | stats)
                    offset += size

        sort_keys = ["doc_id", "content"]
        sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        block_index = append_to_working_table(
            sorted_tokens.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)
        )
        with_running_total = scan_in_order(
            block_index, [], ["file", "offset"], sums={"end": "n_tokens"}
        )
        checkpoints = with_running_total.select(
            *block_index.columns, (col("end") - col("n_tokens")).alias("start")
        )
        checkpoints.write.parquet(f"{folder}/checkpoints")


def read_tokens(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token store as `doc_id`, `start`, `n_tokens` and `ids` (little-endian unsigned 32-bit integers).

    `between` filters to an inclusive `doc_id` range, and blocks outside it are skipped. A block that fails
    checksum validation raises an error.
    """
    folder = files.qualify_path(spark, folder)
    with open_file(f"{folder}/frequencies.bin") as frequency_file:
        frequency_table = FrequencyTable.from_bytes(frequency_file.read())

    def read_blocks(batches: Batches) -> Batches:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{block['file']}") as part_file:
                data = part_file.read_at(block["size"], block["offset"])
            try:
                doc_ids, offsets, token_ids = _decode_block(frequency_table, data)
            except ValueError as error:
                raise ValueError(
                    f"{block['file']}, byte {block['offset']}: {error}"
                ) from error
            doc_metadata = {
                "doc_id": doc_ids,
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                doc_metadata | {"ids": to_binary_array(token_ids, offsets)}
            )

    blocks = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start BIGINT").parquet(
        f"{folder}/checkpoints"
    )
    if between:
        min_doc_id, max_doc_id = map(lit, between)
        blocks = blocks.filter(
            (col("last_doc_id") >= min_doc_id)
            & (coalesce("first_doc_id", min_doc_id) <= max_doc_id)
        )
    repartitioned = blocks.repartition(get_shuffle_partitions(spark), "start")
    documents = repartitioned.mapInArrow(
        read_blocks, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
    return documents.filter(col("doc_id").between(*between)) if between else documents


def _tokenize_and_pack(
    docs: DataFrame, encoder: TextEncoder, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            token_lists = broadcast_encoder.value.encode(batch["text"])
            offsets = list_offsets(token_lists)
            token_ids = np.insert(
                token_lists.flatten().to_numpy().astype(token_dtype),
                offsets[1:],
                end_id,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(
                        token_ids, offsets + np.arange(len(offsets))
                    ),
                }
            )

    return (
        select_texts(docs)
        .mapInArrow(tokenize, "doc_id BIGINT, ids BINARY")
        .withColumn("content", xxhash64("ids"))
    )


def _count_tokens(
    tokens: DataFrame, vocabulary_size: int, token_dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        local_counts = np.zeros(vocabulary_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                raw_bytes(batch["ids"])[0].view(token_dtype), minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "uses": local_counts[local_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id BIGINT, uses BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _rebatch_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches of about `block_bytes` of token ids, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "ids", block_bytes // 8 + 1):
        buffer.append(batch)
        buffered_bytes += pc.sum(pc.binary_length(batch["ids"])).as_py()
        if buffered_bytes >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_block(
    frequency_table: FrequencyTable,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> bytes:
    states, words = frequency_table.encode(token_ids)
    non_null_doc_ids = doc_ids.drop_null().to_numpy()
    counts = len(lengths), len(non_null_doc_ids), len(states), len(words)
    header = struct.pack(
        _HEADER,
        _MAGIC,
        frequency_table.checksum,
        zlib.crc32(token_ids.astype("<u4")),
        *counts,
    )
    body = b"".join(
        [
            header,
            non_null_doc_ids.astype("<i8"),
            lengths.astype("<u4"),
            states.astype("<u8"),
            words.astype("<u4"),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def _decode_block(
    frequency_table: FrequencyTable, data: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if not data.startswith(_MAGIC) or zlib.crc32(data[:-4]) != int.from_bytes(
        data[-4:], "little"
    ):
        raise ValueError("the block fails its checksum")
    _, table_checksum, ids_checksum, num_docs, num_doc_ids, num_lanes, num_words = (
        struct.unpack_from(_HEADER, data)
    )
    if table_checksum != frequency_table.checksum:
        raise ValueError("the frequency table fails its checksum")
    layout = np.dtype(
        f"({num_doc_ids},)<i8, ({num_docs},)<u4, ({num_lanes},)<u8, ({num_words},)<u4"
    )
    doc_ids, lengths, states, words = np.frombuffer(
        data, layout, 1, struct.calcsize(_HEADER)
    )[0]
    offsets = lengths_to_offsets(lengths)
    token_ids = frequency_table.decode(states, words, offsets[-1])
    if zlib.crc32(token_ids) != ids_checksum:
        raise ValueError("the decoded ids fail their checksum")
    return (
        pa.concat_arrays(
            [pa.nulls(num_docs - num_doc_ids, pa.int64()), pa.array(doc_ids)]
        ),
        offsets,
        token_ids,
    )
