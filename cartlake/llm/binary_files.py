"""Binary file writes and byte-range reads for tasks, on any Arrow-supported filesystem: local, HDFS, S3 or GCS."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cartlake.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise `FileExistsError` if it is not empty."""
    if files.names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return folder


@contextmanager
def publishing(file: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so failed or retried tasks expose no partial output."""
    filesystem, path = _resolve_filesystem(file)
    temp_path = posixpath.join(posixpath.dirname(path), f"_writing-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as output:
        yield output
    filesystem.move(temp_path, path)


def open_file(file: str) -> pa.NativeFile:
    """Open a fully qualified path for random access with `read_at`."""
    filesystem, path = _resolve_filesystem(file)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
