"""Open files on shared storage from inside Spark tasks, which have no Hadoop client in Python.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_file_url(url: str) -> str:
    """Convert a percent-encoded file URL from Spark to a path that readers accept."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(url))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def whole_content(file: pa.NativeFile) -> bytes:
    """Read the entire file as bytes."""
    return file.read()


def column_layout(file: pa.NativeFile) -> bytes:
    """Return a hash of a Parquet file's column names and types, read from its footer."""
    columns = sorted((column.name, str(column.type)) for column in pq.read_schema(file))
    return hashlib.sha256(repr(columns).encode()).digest()


def read_each(
    batches: Iterable[pa.RecordBatch], read: Callable[[pa.NativeFile], bytes], into: str
) -> Iterator[pa.RecordBatch]:
    """Apply `read` to the file at each row's `path`, one at a time, and add it as column `into`."""
    for batch in batches:
        use_large_types = pa.types.is_large_string(batch["path"].type)
        for row_index, path in enumerate(batch["path"].to_pylist()):
            filesystem, fs_path = resolve_filesystem(path)
            with filesystem.open_input_file(fs_path) as file:
                value = pa.array(
                    [read(file)], pa.large_binary() if use_large_types else pa.binary()
                )
            yield batch.slice(row_index, 1).append_column(into, value)
