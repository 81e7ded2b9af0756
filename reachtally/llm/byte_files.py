"""File writes and byte-range reads for use inside Spark tasks.

Spark's readers and writers support neither writing raw files nor reading byte ranges, so this
module uses PyArrow filesystems to access a shared mount, HDFS or an object store.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyarrow import fs


def write_file(folder: str, suffix: str, content: bytes | bytearray) -> str:
    """Write `content` to a content-addressed file in `folder` and return the file name.

    The write is atomic and idempotent. A retried task rewrites the same file and can never change
    the bytes at offsets reported by an earlier attempt.
    """
    filesystem, root = _resolve_filesystem(folder)
    name = f"{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    temp_path = f"{root}/_{uuid4().hex}"
    filesystem.create_dir(root)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{root}/{name}")
    return name


@contextmanager
def range_reader(folder: str) -> Iterator[Callable[[str, int, int], bytes]]:
    """Yield a `read(name, offset, length)` function for `folder` that caches open file handles."""
    filesystem, root = _resolve_filesystem(folder)
    open_file = lru_cache(maxsize=16)(
        lambda name: filesystem.open_input_file(f"{root}/{name}")
    )
    try:
        yield lambda name, offset, length: open_file(name).read_at(length, offset)
    finally:
        open_file.cache_clear()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
