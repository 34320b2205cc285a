"""Find the earlier candidate segments that each document segment must be matched against.

A window is a run of consecutive words (a shingle), and a segment is `SEGMENT_WINDOWS` consecutive windows. Matching
every segment against the whole corpus would be quadratic, so fingerprints are used to link each potentially
repeated window to one segment that contains it in a document with a lower id.

Any document with a lower id is a valid source. Each input slice therefore deduplicates map-side and shuffles each
fingerprint only for its lowest document id, so even a passage shared by a third of all documents creates no hot key.

Fingerprints are shuffled as packed rows (parcels), one per slice and bucket. Buckets have a fixed size, so a large
corpus has more buckets than a slice has windows. Partitioning then takes several shuffles with limited fan-out,
which avoids nearly empty packed rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cartlake.llm.arrays import Batches, parent_indices, concat_ranges, slice_batches
from cartlake.llm.words import hash_shingles, split_words
from cartlake.session import get_shuffle_partitions

SEGMENT_WINDOWS = 128

_LINK_COLUMNS = ["doc_id", "segment", "source_id", "source_segment"]
_PARCEL = "bucket INT, fingerprints BINARY, places BINARY, links BINARY"
_SLICE_BYTES = 2**22
_TEXT_BYTES_PER_BUCKET = 2**22
# Use several buckets per partition to keep partition sizes balanced.
_MIN_BUCKETS = 512
# One shuffle handles up to 32 GiB of text, and two handle up to 256 TiB.
_FAN_OUT = 2**13
_WINDOWS_IN_MEMORY = 2**20


def find_segment_links(texts: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (`doc_id`, `segment`, `source_id`, `source_segment`) links, where `source_id` < `doc_id`."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_buckets = max(text_bytes // _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS)

    def bucket_windows(buckets: int, batches: Batches) -> Batches:
        for batch in slice_batches(batches, limit=_SLICE_BYTES):
            fingerprints, offsets = hash_shingles(
                split_words(batch["text"]), window_words
            )
            if len(fingerprints):
                doc_ids = batch["doc_id"].to_numpy()[parent_indices(offsets)]
                places = np.stack(
                    [doc_ids, concat_ranges(0, np.diff(offsets)) // SEGMENT_WINDOWS]
                )
                yield _link_and_pack_windows(fingerprints, places, [], buckets)

    current_buckets = min(target_buckets, _FAN_OUT)
    packed_rows = texts.mapInArrow(partial(bucket_windows, current_buckets), _PARCEL)
    while current_buckets < target_buckets:
        current_buckets *= min(math.ceil(target_buckets / current_buckets), _FAN_OUT)
        rebalanced = packed_rows.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        packed_rows = rebalanced.mapInArrow(
            partial(_rebucket_windows, current_buckets), _PARCEL
        )
    by_bucket = packed_rows.repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        _link_buckets, ", ".join(f"{name} BIGINT" for name in _LINK_COLUMNS)
    ).distinct()


def _link_and_pack_windows(
    fingerprints: np.ndarray,
    places: np.ndarray,
    links: Sequence[np.ndarray],
    buckets: int,
) -> pa.RecordBatch:
    """Link duplicate windows and pack the rest by bucket (about nine bytes each), along with new and existing links."""
    new_links, fingerprints, places = _link_duplicates(fingerprints, places)
    bucket_ids = (fingerprints % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "fingerprints": [
                part.tobytes() for part in np.split(fingerprints[order], starts[1:])
            ],
            "places": [
                compress(part.tobytes())
                for part in np.hsplit(places.take(order, 1), starts[1:])
            ],
            "links": [
                part.tobytes()
                for part in np.array_split(
                    np.hstack([new_links, *links]), len(nonempty_buckets), axis=1
                )
            ],
        }
    )


def _opened(
    parcels: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Deserialize each packed row into its bucket, fingerprints, window locations and links."""
    decompress = zstandard.ZstdDecompressor().decompress
    for row in parcels.to_pylist():
        yield (
            row["bucket"],
            np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(decompress(row["places"]), np.int64).reshape(2, -1),
            np.frombuffer(row["links"], np.int64).reshape(4, -1),
        )


def _rebucket_windows(buckets: int, batches: Batches) -> Batches:
    """Repack rows sorted by bucket into a multiple of their current bucket count, limiting each bucket's fan-out."""
    for batch in slice_batches(batches, "fingerprints", 8 * _WINDOWS_IN_MEMORY):
        _, fingerprints, places, links = zip(*_opened(batch))
        yield _link_and_pack_windows(
            np.concatenate(fingerprints), np.hstack(places), links, buckets
        )


def _link_buckets(batches: Batches) -> Batches:
    """Link duplicates one bucket at a time, buffering little more than that bucket's distinct fingerprints."""
    rows = chain.from_iterable(map(_opened, slice_batches(batches, "fingerprints")))

    def flush_links(fingerprints: list, places: list, links: list) -> pa.RecordBatch:
        new_links, *unlinked = _link_duplicates(
            np.concatenate(fingerprints), np.hstack(places)
        )
        link_batch = pa.record_batch(
            list(np.hstack([new_links, *links])), _LINK_COLUMNS
        )
        fingerprints[:], places[:], links[:] = unlinked[:1], unlinked[1:], []
        return link_batch

    for _, bucket_rows in groupby(rows, itemgetter(0)):
        fingerprints, places, links, windows_since_flush = [], [], [], 0
        for _, *arrays in bucket_rows:
            for buffer, array in zip((fingerprints, places, links), arrays):
                buffer.append(array)
            windows_since_flush += len(fingerprints[-1])
            if windows_since_flush > _WINDOWS_IN_MEMORY:
                yield flush_links(fingerprints, places, links)
                windows_since_flush = 0
        yield flush_links(fingerprints, places, links)


def _link_duplicates(
    fingerprints: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link windows to the lowest document id with the same fingerprint. Return the links and the unlinked windows.

    `places` holds one (doc_id, segment) column per window. A link stacks a window's location on that of its source.
    """
    order = np.argsort(fingerprints)
    sorted_fingerprints = fingerprints[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_fingerprints[1:] != sorted_fingerprints[:-1]])
    )
    sizes = np.diff(starts, append=len(order))
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    duplicate_indices = order[concat_ranges(starts, sizes)]
    duplicate_indices = duplicate_indices[
        np.lexsort((*places[::-1, duplicate_indices], np.repeat(starts, sizes)))
    ]
    source_indices = np.arange(len(order))
    source_indices[duplicate_indices] = np.repeat(
        duplicate_indices[np.cumsum(sizes) - sizes], sizes
    )

    is_later_doc = places[0] > places[0][source_indices]
    links = np.vstack(
        [places.compress(is_later_doc, 1), places.take(source_indices[is_later_doc], 1)]
    )
    is_new_link = np.ones(links.shape[1], bool)
    is_new_link[1:] = (links[:, 1:] != links[:, :-1]).any(axis=0)
    return (
        links.compress(is_new_link, 1),
        fingerprints[~is_later_doc],
        places.compress(~is_later_doc, 1),
    )
