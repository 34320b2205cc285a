"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore first
list every candidate record in their byte range, along with the offset of its successor. The real records form a
chain from the start of the file, and pointer jumping finds the chain's first offset in each range in a logarithmic
number of joins. Only then are payloads read, each range by a single task.
"""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm.arrays import SLICE_BYTES, Batches, slice_batches
from cartlake.llm.binary_files import create_output_folder, open_file, publishing
from cartlake.llm.steps import (
    append_to_working_table,
    materialize_result,
    sanitize_text,
)
from cartlake.llm.warc_records import ArchiveRange, format_record
from cartlake.operators.joins import null_safe_join
from cartlake.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 2**22
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest id is written as a response, and the others as
    revisits that refer to it. Null ids sort lowest, and duplicate rows produce duplicate records. A null URL is
    written as `about:blank`, and spaces and control characters in URLs are percent-encoded.

    Returns each `file` with its number of `records`. Empty input produces no files.
    """
    folder = create_output_folder(pages_df.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        sanitize_text(coalesce("url", lit("about:blank"))).alias("url"),
        sanitize_text(col("html")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    grouped_by_digest = captures_df.where(
        length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates_df = grouped_by_digest.agg(
        F.max(struct("page_id", "url")).alias("last"), count("*").alias("n")
    ).where("n > 1")
    originals_df = duplicates_df.selectExpr(
        "digest", "last.page_id AS original_id", "last.url AS original_url"
    )

    def write_partition(batches: Batches) -> Batches:
        rows = _iter_rows(slice_batches(batches, "payload"))
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():07d}.warc{'.gz' * compress}"
        record_count = 0
        with publishing(f"{folder}/{file_name}") as archive:
            for record_count, page in enumerate(chain([first_row], rows), start=1):
                archive.write(
                    format_record(*_build_page_record(warc_date, *page), compress)
                )
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    joined_df = null_safe_join(captures_df, originals_df, ["digest"], "left")
    return append_to_working_table(
        joined_df.mapInArrow(write_partition, "file STRING, records BIGINT")
    )


def read_records(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the archives in `folder`.

    Returns `file`, `offset`, `record_type`, `fields`, `http_headers` and `payload`, where `fields` holds the WARC
    headers keyed by lowercase name. If a file's record chain breaks before the end of the file, one row of type
    `damaged` reports the offset. The rest of that file is skipped, as it cannot be distinguished from payload data.
    """

    def read_ranges(batches: Batches) -> Iterator[tuple]:
        for path, offset in _iter_rows(batches):
            with open_file(path) as file:
                archive = ArchiveRange(
                    file, offset, (offset // range_bytes + 1) * range_bytes
                )
                while offset < archive.end:
                    if not (parsed := archive.record_at(offset)):
                        yield path, offset, DAMAGED, {}, None, b""
                        break
                    (fields, payload), http_headers = parsed[0], None
                    if fields.get("content-type", "").startswith("application/http"):
                        raw_headers, _, payload = payload.partition(b"\r\n\r\n")
                        http_headers = raw_headers.decode("latin-1")
                    yield path, offset, fields.get(
                        "warc-type"
                    ), fields, http_headers, payload
                    offset = parsed[1]

    start_offsets_df = materialize_result(
        spark, lambda: _find_range_start_offsets(spark, folder, range_bytes)
    )
    return _repartition_by_all_columns(start_offsets_df).mapInArrow(
        lambda batches: _batch_rows(read_ranges(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def extract_archived_pages(records_df: DataFrame) -> DataFrame:
    """Extract page metadata from records written by `write_pages`.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. Size and SHA-1 are
    computed from the payload as read; a revisit uses the payload of the response it refers to. Both are null for
    a damaged record, and for a revisit whose response is missing.
    """

    def get_warc_field(name: str) -> Column:
        return col("fields")[f"warc-{name}"]

    is_response = col("record_type") == "response"
    payload_metadata = struct(
        length("payload").cast("bigint").alias("bytes"), sha1("payload").alias("digest")
    )
    pages_df = append_to_working_table(
        records_df.select(
            coalesce(get_warc_field("refers-to"), get_warc_field("record-id")).alias(
                "response"
            ),
            get_warc_field("page-id").try_cast("bigint").alias("page_id"),
            get_warc_field("target-uri").alias("url"),
            "record_type",
            when(is_response, payload_metadata).alias("own"),
        )
    )
    responses_df = (
        pages_df.where(is_response)
        .groupBy("response")
        .agg(F.max(struct("page_id", "own")).alias("original"))
    )
    return null_safe_join(pages_df, responses_df, ["response"], "left").select(
        "page_id",
        col("original.own.bytes").alias("payload_bytes"),
        col("original.own.digest").alias("payload_digest"),
        "record_type",
        when(~is_response, col("original.page_id")).alias("refers_to"),
        "url",
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
    original_url: str,
) -> tuple[dict[str, object], bytes]:
    def build_record_id(*page_key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*page_key, warc_date, digest))).urn}>"

    def encode_target_uri(uri: str) -> str:
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), uri)

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id in (None, page_id):
        return fields, _HTTP_HEADERS % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id, original_url),
        "WARC-Refers-To-Target-URI": encode_target_uri(original_url),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, _HTTP_HEADERS % len(payload)


def _find_range_start_offsets(
    spark: SparkSession, folder: str, range_bytes: int
) -> DataFrame:
    """Return the `file` and first `offset` in each byte range that is reachable from the start of the file."""
    archives_df = append_to_working_table(
        spark.read.load(folder, format="binaryFile").select(
            col("path").alias("file"), "length"
        )
    )
    ranges_df = archives_df.select(
        "file", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )

    def scan_candidates(batches: Batches) -> Iterator[tuple]:
        """Yield each candidate with its `exit`, the first offset on its chain beyond the current range.

        `exit` is null if the chain ends or breaks before leaving the range.
        """
        for path, start in _iter_rows(batches):
            with open_file(path) as file:
                archive, exit_offsets = ArchiveRange(
                    file, start, start + range_bytes
                ), {file.size(): None}
                for offset, next_offset in reversed(list(archive.candidates())):
                    exit_offsets[offset] = exit_offsets.get(
                        next_offset, next_offset if next_offset >= archive.end else None
                    )
                    yield path, offset, next_offset, exit_offsets[offset]

    scanned_df = _repartition_by_all_columns(ranges_df).mapInArrow(
        lambda batches: _batch_rows(scan_candidates(batches), _CANDIDATE_SCHEMA),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    candidates_df = append_to_working_table(scanned_df)
    reachable_df = archives_df.select("file", lit(0).cast("bigint").alias("offset"))
    candidate_starts_df = (
        candidates_df.select("file", "exit")
        .union(reachable_df)
        .distinct()
        .toDF("file", "offset")
    )
    jumps_df = (
        candidates_df.join(candidate_starts_df, ["file", "offset"], "left_semi")
        .select("file", "offset", "exit")
        .dropna()
    )

    # After n iterations, the first 2**n start offsets of each chain are known and each jump spans 2**n of them.
    max_file_bytes = archives_df.agg(F.max("length")).first()[0] or 1
    for _ in range(((max_file_bytes - 1) // range_bytes).bit_length()):
        jumps_df = append_to_working_table(jumps_df)
        reachable_df = append_to_working_table(
            reachable_df.union(
                reachable_df.join(jumps_df, ["file", "offset"]).select("file", "exit")
            )
        )
        two_hop_df = jumps_df.join(
            jumps_df.toDF("file", "exit", "onward"), ["file", "exit"]
        )
        jumps_df = two_hop_df.select("file", "offset", col("onward").alias("exit"))
    return reachable_df


def _repartition_by_all_columns(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
