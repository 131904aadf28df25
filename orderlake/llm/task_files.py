"""Files that tasks read and write themselves, in a folder that all executors share.

Paths are URIs of a shared mount or of a store that Arrow knows (``hdfs://``, ``s3://``, ``gs://``, ``abfs://``).
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    store, name = _locate(path)
    return store.open_input_file(name)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task that was lost can simply run again."""
    store, name = _locate(path)
    folder = posixpath.dirname(name)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(draft, buffer_size=1 << 20) as stream:
        yield stream
    store.move(draft, name)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
