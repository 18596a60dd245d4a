"""Direct Python access to the file systems behind Spark paths and URIs."""

import hashlib
import io
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20
_DIGEST_BYTES = 1 << 18

# Maximum object size for an S3 server-side copy.
_MAX_SERVER_COPY_BYTES = 5 * 10**9


def connect(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute path to a file system and a path within it."""
    scheme, _, remainder = location.rstrip("/").partition(":")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{remainder}")


def is_object_store(file_system: fs.FileSystem) -> bool:
    """Return whether this is an object store, which has atomic writes and no real directories."""
    return file_system.type_name in ("s3", "gcs")


def move(file_system: fs.FileSystem, source: str, target: str) -> None:
    """Rename a file, creating the target's parent directory if needed."""
    try:
        file_system.move(source, target)
    except OSError:
        if is_object_store(file_system):
            raise
        file_system.create_dir(target.rpartition("/")[0])
        file_system.move(source, target)


def commit_staged_file(
    file_system: fs.FileSystem, staged_path: str, target: str
) -> None:
    """Atomically publish a staged file at ``target``, copying it if it is too large to rename."""
    if (
        is_object_store(file_system)
        and file_system.get_file_info(staged_path).size > _MAX_SERVER_COPY_BYTES
    ):
        with file_system.open_input_stream(staged_path, None) as input_stream:
            with file_system.open_output_stream(target, None) as output_stream:
                shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
    else:
        move(file_system, staged_path, target)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing; it becomes visible at ``location`` only once closed."""
    file_system, path = connect(location)
    parent_dir = path.rpartition("/")[0]
    write_path = path
    if not is_object_store(file_system):
        file_system.create_dir(parent_dir)
        write_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(write_path, None, _BUFFER_BYTES) as file:
        yield file
    if write_path != path:
        file_system.move(write_path, path)


def compute_sha256(file: pa.NativeFile) -> str:
    """Compute the SHA-256 checksum of an open file, using chunks no larger than the file.

    ``hashlib.file_digest`` zeroes a full buffer first, which costs more than hashing a small file.
    """
    digest = hashlib.sha256()
    chunk_size = min(file.size(), _DIGEST_BYTES)
    while chunk := file.read(chunk_size):
        digest.update(chunk)
    return digest.hexdigest()


def lines_in_range(file_system: fs.FileSystem, path: str, byte_range: dict) -> bytes:
    """Read the complete lines that begin within ``[start, end)`` of ``byte_range``.

    Raises ``OSError`` if the file no longer matches the range's ``size_bytes`` and ``modified_ns``,
    so that ranges from different versions of a file are never combined.
    """
    with io.BufferedReader(file_system.open_input_file(path)) as file:
        if byte_range["start"]:
            file.seek(byte_range["start"] - 1)
            file.readline()
        block = file.read(max(byte_range["end"] - file.tell(), 0))
        if block and not block.endswith(b"\n"):
            block += file.readline()
    info = file_system.get_file_info(path)
    if (info.size, info.mtime_ns) != (
        byte_range["size_bytes"],
        byte_range["modified_ns"],
    ):
        raise OSError(f"{path} was replaced while it was being read")
    return block
