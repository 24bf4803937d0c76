"""Access the shared scratch directory from tasks, for data that is memory-mapped or streamed rather than shuffled."""

from __future__ import annotations

import re

from pyarrow import fs


def is_mounted(path: str) -> bool:
    """Return whether a Hadoop path is on the local file system, which is assumed to be mounted on every node."""
    return path.startswith(("file:", "/"))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and the path within it. Mounted files are read with mmap."""
    if is_mounted(path):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    scheme, authority, uri_path = re.fullmatch("([^:]+)://([^/]*)(.*)", path).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path
