"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

An index is a folder containing:

- `approximations/`: Parquet with one row per page of vectors. Each page quantizes every dimension's range into
  cells and stores a cell index of a few bits per vector and dimension.
- `*.vectors`: the exact vectors, stored page by page as fixed-width rows in the narrowest lossless dtype.

A search scans only the approximations, using the cell corners to bound each score. It then reads exact vectors in
descending order of upper bound, and stops when no remaining bound reaches the k-th score. A score is a negated
distance, so this is equivalent to ascending order of distance lower bound.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, size
from pyspark.sql.types import IntegralType

from cartlake.llm.arrays import (
    Batches,
    chunk_bounds,
    list_offsets,
    matrix_to_list_array,
    parent_indices,
    concat_ranges,
)
from cartlake.llm.binary_files import create_output_folder, open_file, publishing
from cartlake.llm.steps import collect_in_blocks, broadcast_sequentially
from cartlake.operators.picking import top_per_group
from cartlake.sources import files

CELL_BITS = 5
PAGE_COMPONENTS = 2**19
QUERY_BLOCK_BYTES = 2**25

_BOUNDS_PER_BATCH = 2**20
_COMPONENTS_PER_BATCH = 2**21
# Reads of vectors at most this many bytes apart are coalesced into a single read.
_GAP_BYTES = 2**12
# Bounds are widened by this fraction of the largest possible score, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-10


def write_index(
    vectors_df: DataFrame,
    folder: str,
    bits: int = CELL_BITS,
    page_components: int = PAGE_COMPONENTS,
) -> None:
    """Write an index of `vec_id` and `embedding` to a new folder, without a shuffle.

    Integer vectors are scored as 64-bit integers and all others as doubles. Rows with a null id, a null vector,
    or a null or non-finite component are skipped. Shorter vectors are treated as zero-padded.
    Empty input produces an empty, searchable index.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell takes 1 to 8 bits")
    folder = create_output_folder(vectors_df.sparkSession, folder)
    valid_df, element_type = _filter_valid_vectors(vectors_df)

    def write_partition(batches: Batches) -> Batches:
        pages = _rebatch_into_pages(batches, page_components)
        if (first_page := next(pages, None)) is None:
            return
        # A retried task may see its rows in a different order, so it must not overwrite an earlier attempt's file.
        file_name = f"{uuid.uuid4().hex}.vectors"
        offset = 0
        with publishing(f"{folder}/{file_name}") as output:
            for page in chain([first_page], pages):
                matrix = _to_matrix(
                    page["embedding"], max(len(page["embedding"][0]), 1)
                )
                downcast_matrix = _downcast(matrix)
                page_metadata = {
                    "file": [file_name],
                    "offset": [offset],
                    "stored_as": [downcast_matrix.dtype.str],
                }
                yield pa.record_batch(
                    page_metadata | _quantize_vectors(page["vec_id"], matrix, bits)
                )
                offset += output.write(downcast_matrix.tobytes())

    grid_schema = f"bits INT, origin ARRAY<{element_type}>, step ARRAY<DOUBLE>"
    page_schema = f"file STRING, offset BIGINT, stored_as STRING, ids ARRAY<BIGINT>, {grid_schema}, cells BINARY"
    valid_df.mapInArrow(write_partition, page_schema).write.parquet(
        f"{folder}/approximations"
    )


def search_index(
    folder: str, queries_df: DataFrame, k: int, block_bytes: int = QUERY_BLOCK_BYTES
) -> DataFrame:
    """Return up to `k` highest-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries_df` follows the same schema and rules as the input to `write_index`. A query never matches its own id,
    and ties are broken by lowest id. Duplicate rows in the index are ranked separately. Queries are deduplicated
    by id, keeping the greatest vector, and broadcast in blocks of `block_bytes`. Each block requires one scan of
    the approximations.
    """
    spark = queries_df.sparkSession
    folder = files.qualify_path(spark, folder)
    pages_df = spark.read.parquet(f"{folder}/approximations")
    valid_df, element_type = _filter_valid_vectors(queries_df)
    is_integral = element_type == "BIGINT" and isinstance(
        pages_df.schema["origin"].dataType.elementType, IntegralType
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )

    def search_block(query_block: Broadcast) -> DataFrame:
        def scan_partition(batches: Batches) -> Batches:
            top_k = RunningTopK(
                query_block.value, k, np.int64 if is_integral else np.float64
            )
            for page in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                with open_file(f"{folder}/{page['file'].as_py()}") as file:
                    top_k.visit(page, file)
            yield top_k.as_batch()

        return pages_df.mapInArrow(
            scan_partition,
            f"query_id BIGINT, vec_id BIGINT, score {'BIGINT' if is_integral else 'DOUBLE'}",
        )

    query_blocks = collect_in_blocks(
        deduplicated_df, "vec_id", 8 * size("embedding") + 16 * k, block_bytes
    )
    ranked_df = top_per_group(
        broadcast_sequentially(spark, query_blocks, search_block),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors_df: DataFrame) -> tuple[DataFrame, str]:
    element_type = (
        "BIGINT"
        if isinstance(vectors_df.schema["embedding"].dataType.elementType, IntegralType)
        else "DOUBLE"
    )
    typed_df = vectors_df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"ARRAY<{element_type}>")
    )
    return (
        typed_df.filter(
            isnotnull("vec_id") & forall("embedding", lambda x: F.abs(x * 1.0) < np.inf)
        ),
        element_type,
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `width`.

    Truncation does not affect scores, because the dropped components would only be multiplied by zero padding.
    """
    offsets = list_offsets(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    columns = concat_ranges(0, np.diff(offsets))
    matrix[parent_indices(offsets)[columns < width], columns[columns < width]] = values[
        columns < width
    ]
    return matrix


def _rebatch_into_pages(batches: Batches, page_components: int) -> Batches:
    """Regroup rows into batches of equal-length vectors, with about `page_components` values per batch."""
    for batch in batches:
        lengths = np.diff(list_offsets(batch["embedding"]))
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            for start, end in chunk_bounds(
                np.full(len(same_length_rows), length + 1), page_components
            ):
                yield same_length_rows[start:end]


def _downcast(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to the narrowest little-endian dtype that preserves every value."""
    dtypes = (
        ("<i1", "<i2", "<i4", "<i8") if matrix.dtype.kind == "i" else ("<f4", "<f8")
    )
    with np.errstate(over="ignore"):
        return next(
            candidate
            for candidate in map(matrix.astype, dtypes)
            if np.array_equal(candidate, matrix)
        )


def _quantize_vectors(
    ids: pa.Array, matrix: np.ndarray, bits: int
) -> dict[str, pa.Array]:
    min_values = matrix.min(axis=0)
    origin = min_values.astype(np.float64)
    step = (matrix.max(axis=0) - origin) / 2**bits
    cells = np.minimum(
        (matrix - origin) / np.where(step > 0, step, 1), 2**bits - 1
    ).astype(np.uint8)
    cell_bits = np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
    return {
        "ids": matrix_to_list_array(ids.to_numpy()[None]),
        "bits": pa.array([bits], pa.int32()),
        "origin": matrix_to_list_array(min_values[None]),
        "step": matrix_to_list_array(step[None]),
        "cells": pa.array([np.packbits(cell_bits).tobytes()]),
    }


class _ExactVectors:
    """Lazily loaded exact vectors for one page. Entries in `rows` are zero until fetched from the file."""

    def __init__(self, page: pa.StructScalar, file: pa.NativeFile):
        self._file = file
        self._offset = page["offset"].as_py()
        self.rows = np.zeros(
            (len(page["ids"]), len(page["origin"])), page["stored_as"].as_py()
        )
        self._is_fetched = np.zeros(len(self.rows), bool)

    def fetch(self, vector_indices: np.ndarray) -> None:
        missing = np.unique(vector_indices[~self._is_fetched[vector_indices]])
        row_bytes = self.rows[0].nbytes
        if not len(missing):
            return
        for read_group in np.split(
            missing, 1 + np.flatnonzero((np.diff(missing) - 1) * row_bytes > _GAP_BYTES)
        ):
            start = int(read_group[0])
            end = int(read_group[-1]) + 1
            data = self._file.read_at(
                (end - start) * row_bytes, self._offset + start * row_bytes
            )
            self.rows[start:end] = np.frombuffer(data, self.rows.dtype).reshape(
                self.rows[start:end].shape
            )
            self._is_fetched[start:end] = True


class RunningTopK:
    """Track each query's top `k` matches across the pages a task has scanned, and use them to prune later pages."""

    def __init__(self, queries: pa.Table, k: int, number: type):
        self._query_ids = queries["vec_id"].to_numpy()
        self._vectors = queries["embedding"].combine_chunks()
        self._k = k
        self._nothing = -np.iinfo(np.int64).max if number is np.int64 else -np.inf
        self._scores = np.full((len(queries), k), self._nothing, number)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.vectors_read = 0

    def visit(self, page: pa.StructScalar, file: pa.NativeFile) -> None:
        """Search one page of approximations, reading its exact vectors from `file` as needed."""
        ids, origin, step = (
            page[name].values.to_numpy() for name in ("ids", "origin", "step")
        )
        origin = origin.astype(np.float64)
        bits = page["bits"].as_py()
        exact_vectors = _ExactVectors(page, file)
        cell_bits = np.unpackbits(
            np.frombuffer(page["cells"].as_buffer(), np.uint8),
            count=exact_vectors.rows.size * bits,
        )
        cells = np.packbits(
            cell_bits.reshape(*exact_vectors.rows.shape, bits),
            axis=-1,
            bitorder="little",
        )[..., 0]
        centres = origin + (cells + 0.5) * step
        radius = step / 2 + _ROUNDING_MARGIN * (np.abs(origin) + step * 2**bits)

        batch_size = (
            min(
                _BOUNDS_PER_BATCH // len(ids),
                _COMPONENTS_PER_BATCH // (self._k * len(origin)),
            )
            + 1
        )
        for start in range(0, len(self._query_ids), batch_size):
            query_vectors = _to_matrix(
                self._vectors[start : start + batch_size], len(origin)
            )
            query_indices = np.arange(start, start + len(query_vectors))
            estimates = query_vectors.astype(np.float64) @ centres.T
            estimates[self._query_ids[query_indices, None] == ids] = -np.inf
            for rows, vector_indices, is_valid in self._in_bound_order(
                query_indices, estimates, np.abs(query_vectors) @ radius
            ):
                exact_vectors.fetch(vector_indices[is_valid])
                scores = np.einsum(
                    "qd,qvd->qv",
                    query_vectors[rows],
                    exact_vectors.rows[vector_indices],
                )
                self._keep_best(
                    query_indices[rows],
                    np.where(is_valid, scores, self._nothing),
                    ids[vector_indices],
                )
                self.vectors_read += is_valid.sum()

    def _in_bound_order(
        self, query_indices: np.ndarray, estimates: np.ndarray, max_error: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each query's candidates, `k` at a time by descending upper bound, until none can enter its top k."""
        kth_index = estimates.shape[1] - self._k
        kth_estimate = (
            np.partition(estimates, kth_index, axis=1)[:, kth_index]
            if kth_index > 0
            else -np.inf
        )
        kth_lower_bound = np.maximum(
            kth_estimate - max_error, self._scores[query_indices, -1]
        )
        rows, vector_indices = np.nonzero(
            (estimates >= (kth_lower_bound - max_error)[:, None])
            & (estimates > -np.inf)
        )
        upper_bounds = estimates[rows, vector_indices] + max_error[rows]
        order = np.lexsort((-upper_bounds, rows))
        vector_indices = vector_indices[order]
        upper_bounds = upper_bounds[order]

        rows, cursors, counts = np.unique(rows, return_index=True, return_counts=True)
        ends = cursors + counts
        while len(rows):
            positions = cursors[:, None] + np.arange(self._k)
            yield rows, vector_indices.take(positions, mode="clip"), positions < ends[
                :, None
            ]
            cursors = cursors + self._k
            is_active = (cursors < ends) & (
                upper_bounds.take(cursors, mode="clip")
                >= self._scores[query_indices[rows], -1]
            )
            rows = rows[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]

    def _keep_best(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores, ids = np.hstack([self._scores[query_indices], scores]), np.hstack(
            [self._ids[query_indices], ids]
        )
        top_indices = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(values, top_indices, 1) for values in (scores, ids)
        )

    def as_batch(self) -> pa.RecordBatch:
        has_match = self._scores > self._nothing
        query_ids = np.repeat(self._query_ids, has_match.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_match],
                "score": self._scores[has_match],
            }
        )
