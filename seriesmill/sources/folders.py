"""Per-task file operations on the bucket directories under a common root."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote, unquote

from pyarrow import NativeFile, fs

from seriesmill.sources.filesystems import (
    connect,
    is_object_store,
    lines_in_range,
    move,
    commit_staged_file,
)

# Sibling directories of the buckets, for in-progress writes and objects removed by a mirror run.
INCOMING_DIR = "_incoming"
RETIRED_DIR = "_retired"

# Bucket subdirectory for objects whose keys cannot be used as paths.
_ESCAPED_DIR = "~escaped"
_MAX_NAME_BYTES = 255
_MAX_ESCAPED_NAME_CHARS = 200


def _is_safe_path(key: str) -> bool:
    segments = key.split("/")
    return segments[0] != _ESCAPED_DIR and all(
        name not in ("", ".", "..")
        and "\0" not in name
        and len(name.encode()) <= _MAX_NAME_BYTES
        for name in segments
    )


def _key_to_escaped_path(key: str) -> str:
    encoded_key = quote(key, safe="")
    width = _MAX_ESCAPED_NAME_CHARS
    segments = [
        encoded_key[start : start + width]
        for start in range(0, len(encoded_key), width)
    ]
    return f"{_ESCAPED_DIR}/{'+/'.join(segments)}="


def _path_to_key(path: str) -> str:
    prefix, _, escaped = path.partition("/")
    return (
        unquote(escaped.replace("+/", "").removesuffix("="))
        if prefix == _ESCAPED_DIR
        else path
    )


class BucketFolders:
    """Stores each object as a file at ``<root>/<feed_id>/<object_key>``, one directory per feed.

    A key that traverses out of its directory (``../x``), exceeds the file name limit or conflicts
    with a directory (``a`` and ``a/b``) is stored under an escaped name, which listings decode.
    Every file system call is a round trip, so operations try the common case first and inspect
    the directory only on failure.
    """

    def __init__(self, root: str):
        self.root = root
        self._incoming: str | None = None

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        return connect(self.root)

    @property
    def _files(self) -> fs.FileSystem:
        return self._connection[0]

    def _below_root(self, *segments) -> str:
        return "/".join([self._connection[1], *map(str, segments)])

    def _unfinished_path(self) -> str:
        # Give each task its own temporary directory to avoid directory lock contention.
        if self._incoming is None:
            temp_dir = self._below_root(INCOMING_DIR, uuid.uuid4().hex)
            self._files.create_dir(temp_dir)
            self._incoming = temp_dir
        return f"{self._incoming}/{uuid.uuid4().hex}"

    def _file_at(self, feed_id: int, path: str) -> fs.FileInfo | None:
        info = self._files.get_file_info(self._below_root(feed_id, path))
        return info if info.is_file else None

    def _locate(self, feed_id: int, key: str) -> fs.FileInfo | None:
        unescaped_info = self._file_at(feed_id, key) if _is_safe_path(key) else None
        return unescaped_info or self._file_at(feed_id, _key_to_escaped_path(key))

    def _clashes(self, feed_id: int, key: str) -> bool:
        segments = key.split("/")
        *parents, leaf = self._files.get_file_info(
            [
                self._below_root(feed_id, *segments[:depth])
                for depth in range(1, len(segments) + 1)
            ]
        )
        return leaf.type == fs.FileType.Directory or any(
            parent.is_file for parent in parents
        )

    def _usual_path(self, feed_id: int, key: str) -> str:
        return self._below_root(
            feed_id, key if _is_safe_path(key) else _key_to_escaped_path(key)
        )

    def _store(self, path: str, content: bytes, content_type: str | None) -> None:
        metadata = {"Content-Type": content_type} if content_type else None
        with self._files.open_output_stream(
            path, compression=None, metadata=metadata
        ) as file:
            file.write(content)

    def feed_ids(self) -> Iterator[int]:
        """Yield the ID of each feed that has a directory."""
        selector = fs.FileSelector(self._below_root(), allow_not_found=True)
        for info in self._files.get_file_info(selector):
            if not info.is_file and info.base_name.removeprefix("-").isdecimal():
                yield int(info.base_name)

    def objects(self, feed_id: int) -> Iterator[tuple[str, int]]:
        """Recursively list a feed's directory, yielding each object's key and size."""
        feed_dir = self._below_root(feed_id)
        selector = fs.FileSelector(feed_dir, allow_not_found=True, recursive=True)
        for info in self._files.get_file_info(selector):
            if info.is_file:
                yield _path_to_key(info.path[len(feed_dir) + 1 :]), info.size

    def version(self, feed_id: int, key: str) -> tuple[int, int] | None:
        """Return an object's size and modification time, or None if it does not exist."""
        info = self._locate(feed_id, key)
        return (info.size, info.mtime_ns) if info else None

    def lines_in_range(self, feed_id: int, key: str, byte_range: dict) -> bytes:
        """Read an object's lines in ``byte_range``; see ``filesystems.lines_in_range``."""
        info = self._locate(feed_id, key)
        path = info.path if info else self._usual_path(feed_id, key)
        return lines_in_range(self._files, path, byte_range)

    def open(self, feed_id: int, key: str) -> NativeFile | None:
        """Open an object for reading, or return None if it does not exist."""
        try:
            return self._files.open_input_file(self._usual_path(feed_id, key))
        except OSError:
            info = self._locate(feed_id, key)
            return self._files.open_input_file(info.path) if info else None

    def put(
        self, feed_id: int, key: str, content: bytes, content_type: str | None = None
    ) -> None:
        """Atomically create or replace an object, so readers never see a partial write."""
        if is_object_store(self._files):
            self._store(self._usual_path(feed_id, key), content, content_type)
            return
        temp_path = self._unfinished_path()
        self._store(temp_path, content, content_type)
        self._move_in(temp_path, feed_id, key)

    def close(self) -> None:
        """Delete the temporary directory created by ``put``, if any."""
        if self._incoming is not None:
            self._files.delete_dir(self._incoming)
            self._incoming = None

    def _move_in(self, path: str, feed_id: int, key: str) -> None:
        # Only an object with an escaped name can be stored at a non-default path.
        existing = self._file_at(feed_id, _key_to_escaped_path(key)) and self._locate(
            feed_id, key
        )
        target = existing.path if existing else self._usual_path(feed_id, key)
        try:
            commit_staged_file(self._files, path, target)
        except OSError:
            if not _is_safe_path(key) or not self._clashes(feed_id, key):
                raise
            commit_staged_file(
                self._files, path, self._below_root(feed_id, _key_to_escaped_path(key))
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging directory outside the buckets; delete it and its contents on exit."""
        staging_dir = f"{INCOMING_DIR}/{uuid.uuid4().hex}"
        self._files.create_dir(self._below_root(staging_dir))
        try:
            yield f"{self.root.rstrip('/')}/{staging_dir}"
        finally:
            self._files.delete_dir(self._below_root(staging_dir))

    def commit(self, feed_id: int, key: str, staged_path: str) -> None:
        """Commit a file from a ``staging`` directory as an object; a no-op if already moved."""
        path = self._connection[1] + staged_path.removeprefix(self.root.rstrip("/"))
        try:
            self._move_in(path, feed_id, key)
        except OSError:
            if self._files.get_file_info(path).is_file or not self._locate(
                feed_id, key
            ):
                raise

    def retire(self, feed_id: int, key: str, run_id: str) -> None:
        """Soft-delete an object by moving it from its bucket to ``_retired/<run_id>``.

        Does nothing if the object no longer exists.
        """
        if info := self._locate(feed_id, key):
            relative_path = info.path[len(self._below_root()) + 1 :]
            move(
                self._files,
                info.path,
                self._below_root(RETIRED_DIR, run_id, relative_path),
            )
