"""File access from Python workers on executors.

Executors write extracted files through pyarrow's file systems, which cover
local and mounted folders, HDFS, S3, GCS and Azure Blob Storage.  Writes go
to a temporary name first and are then moved into place, so a retried task
never leaves a partial file behind.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote


def filesystem_and_path(uri: str):
    """(pyarrow FileSystem, path inside it) for a Hadoop URI or a plain path.

    As in Hadoop, ``#``, ``?`` and ``%`` in a path stand for themselves, and
    ``s3a`` and ``s3n`` name the same storage as ``s3``.
    """
    from pyarrow import fs

    scheme, found, rest = uri.partition(":")
    if not found or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest)}")


def write_file_atomically(filesystem, path: str, chunks) -> tuple[int, str]:
    """Write byte chunks to ``path`` via a temporary name; return (size, sha256)."""
    import hashlib

    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    size = 0
    with filesystem.open_output_stream(tmp, compression=None) as out:
        for chunk in chunks:
            digest.update(chunk)
            size += len(chunk)
            out.write(chunk)
    filesystem.move(tmp, path)
    return size, digest.hexdigest()
