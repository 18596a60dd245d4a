"""Tests for bucket folders and block-based reads of their text files."""

import hashlib
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from seriesmill.operators.series_files import parse_file_lines, validate_files
from seriesmill.operators.text_files import from_contents
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.folders import BucketFolders
from seriesmill.sources.tasks import flat_map_rows
from tests.awkward_rows import EDGE_CASE_ROWS, HEADER
from tests.support import assert_same_rows, create_df, collect_rows

OBJECTS_SCHEMA = "feed_id bigint, object_key string, content binary"
OBJECT_KEYS = [
    "plain",
    "Plain",
    "_hidden",
    ".crc",
    "a b%20?é",
    "x.gz",
    "dir/file",
    "dir",
    "file",
    "file/below",
    "",
    ".",
    "..",
    "../1/plain",
    "/root",
    "end/",
    "nul\0",
    "é" * 300,
    "~escaped",
    "~escaped/=",
]


@pytest.fixture
def folders(tmp_path):
    return BucketFolders(f"file:{tmp_path}")


def test_keys_round_trip_without_path_traversal(folders, tmp_path):
    for content in (b"first", b"second"):
        for key in OBJECT_KEYS:
            folders.put(-2, key, content + key.encode())
    assert sorted(key for key, _ in folders.objects(-2)) == sorted(OBJECT_KEYS)
    assert all(
        folders.open(-2, key).read() == b"second" + key.encode() for key in OBJECT_KEYS
    )
    assert list(folders.feed_ids()) == [-2]
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(path.is_relative_to(tmp_path / "-2") for path in files)
    assert (tmp_path / "-2" / "x.gz").read_bytes() == b"secondx.gz"


def test_overwrite_does_not_affect_open_reader(folders):
    folders.put(1, "key", b"old")
    with folders.open(1, "key") as reader:
        folders.put(1, "key", b"new and longer")
        assert reader.read() == b"old"


def test_object_store_put_uploads_once_with_content_type(monkeypatch):
    mock_s3 = MagicMock(type_name="s3")
    mock_fs_cls = MagicMock()
    mock_fs_cls.from_uri.return_value = mock_s3, "mirrors/all"
    monkeypatch.setattr("pyarrow.fs.FileSystem", mock_fs_cls)
    BucketFolders("s3a://mirrors/all/").put(7, "key", b"{}", "application/json")
    mock_fs_cls.from_uri.assert_called_once_with("s3://mirrors/all")
    mock_s3.open_output_stream.assert_called_once_with(
        "mirrors/all/7/key",
        compression=None,
        metadata={"Content-Type": "application/json"},
    )
    mock_s3.move.assert_not_called()


def test_retire_preserves_content_and_is_idempotent(folders, tmp_path):
    folders.put(1, "dir/key", b"precious")
    folders.retire(1, "dir/key", "run")
    folders.retire(1, "dir/key", "run")
    folders.retire(1, "dir", "run")
    assert list(folders.objects(1)) == []
    assert (tmp_path / "_retired/run/1/dir/key").read_bytes() == b"precious"


def write_staged_file(staging_dir: str, name: str, content: bytes) -> str:
    Path(staging_dir.removeprefix("file:"), name).write_bytes(content)
    return f"{staging_dir}/{name}"


def test_plain_keys_require_few_filesystem_calls(folders, tmp_path, monkeypatch):
    fs_spy = MagicMock(wraps=fs.LocalFileSystem(), type_name="local")
    monkeypatch.setattr(
        "seriesmill.sources.folders.connect", lambda _: (fs_spy, str(tmp_path))
    )

    def record_calls(operation, *args) -> list[str]:
        fs_spy.reset_mock()
        operation(1, *args)
        return [name for name, *_ in fs_spy.method_calls]

    folders.put(1, "first", b"")
    assert record_calls(folders.put, "second", b"") == [
        "open_output_stream",
        "get_file_info",
        "move",
    ]
    assert record_calls(folders.open, "second") == ["open_input_file"]
    with folders.staging() as staging_dir:
        staged_path = write_staged_file(staging_dir, "body", b"")
        assert record_calls(folders.commit, "third", staged_path) == [
            "get_file_info",
            "move",
        ]


def test_each_writer_uses_separate_staging_directory(spark, folders, tmp_path):
    other_writer = BucketFolders(folders.root)
    for writer in (folders, other_writer):
        writer.put(1, "key", b"old")
    assert len(list((tmp_path / "_incoming").iterdir())) == 2
    other_writer.close()
    BucketStore(spark, folders.root).write(
        create_df(spark, [(1, "key", b"new")] * 2, OBJECTS_SCHEMA)
    )
    folders.put(1, "later", b"")
    folders.close()
    assert not any((tmp_path / "_incoming").iterdir())
    assert folders.open(1, "key").read() == b"new"


def test_commit_is_idempotent_but_fails_on_missing_file(folders):
    with folders.staging() as staging_dir:
        staged_paths = {
            key: write_staged_file(staging_dir, str(n), key.encode())
            for n, key in enumerate(OBJECT_KEYS)
        }
        for key in OBJECT_KEYS * 2:
            folders.commit(1, key, staged_paths[key])
        with pytest.raises(FileNotFoundError):
            folders.commit(1, "lost", f"{staging_dir}/lost")
    assert sorted(key for key, _ in folders.objects(1)) == sorted(OBJECT_KEYS)
    assert all(folders.open(1, key).read() == key.encode() for key in OBJECT_KEYS)


def test_escaped_object_is_overwritten_after_path_conflict_is_removed(folders):
    folders.put(1, "file", b"in the way")
    folders.put(1, "file/below", b"old")
    folders.retire(1, "file", "run")
    folders.put(1, "file/below", b"newer")
    assert list(folders.objects(1)) == [("file/below", 5)]


def test_open_returns_none_for_directories_and_missing_keys(folders):
    folders.put(1, "dir/file", b"")
    assert not any(
        folders.open(1, key) for key in ("dir", "dir/file/below", "absent", "", "..")
    )
    assert folders.open(None, "dir/file") is None


def test_inventory_hashes_full_content_of_matching_objects(spark, folders):
    contents = {key: key.encode() for key in OBJECT_KEYS} | {
        "large": bytes(range(251)) * 5000
    }
    for key, content in (contents | {"left out": b"bytes"}).items():
        folders.put(1, key, content)
    inventory_df = BucketStore(spark, folders.root).inventory(
        where=col("object_key") != "left out"
    )
    expected = [
        (1, key, len(content), hashlib.sha256(content).hexdigest())
        for key, content in contents.items()
    ]
    assert_same_rows(inventory_df, expected)


def test_flat_map_rows_passes_only_consumed_columns_and_drops_them(spark):
    objects = [(1, "a", b"x"), (1, "a", b"x"), (None, None, None), (2, "", b"")]
    result_df = flat_map_rows(
        create_df(spark, objects, OBJECTS_SCHEMA),
        "seen string",
        lambda row: [(repr(row),)],
        ["content"],
    )
    assert_same_rows(
        result_df,
        [(*object_ref, repr({"content": content})) for *object_ref, content in objects],
    )


@pytest.mark.parametrize("block_bytes", [1, 17])
def test_byte_range_and_line_block_reads_match_whole_file_read(
    spark, tmp_path, block_bytes
):
    objects_df = create_df(
        spark, EDGE_CASE_ROWS["bucket_objects"], "bucket_objects"
    ).drop("modified_at")
    store = BucketStore(spark, str(tmp_path), block_bytes)
    store.write(objects_df)
    whole_files = from_contents(objects_df)
    for files in (
        store.open_text(store.list_objects()),
        from_contents(objects_df, block_lines=2),
    ):
        assert_same_rows(parse_file_lines(files), parse_file_lines(whole_files))
        assert_same_rows(validate_files(files), validate_files(whole_files))


def test_read_fails_if_file_is_replaced_between_passes(spark, tmp_path):
    def make_object_df(header: bytes):
        return create_df(
            spark, [(1, "file", header + b"A\t2013\tQ01\t7\t\n")], OBJECTS_SCHEMA
        )

    store = BucketStore(spark, str(tmp_path))
    store.write(make_object_df(HEADER))
    opened_files = store.open_text(store.list_objects())
    store.write(make_object_df(b"series_id\tvalue\tperiod\tyear\tfootnote_codes\n"))
    with pytest.raises(PythonException, match="was replaced while it was being read"):
        parse_file_lines(opened_files).collect()


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    objects_df = create_df(
        spark, [(1, "big", HEADER + b"A\t2013\tQ01\t1\t\n" * 5000)], OBJECTS_SCHEMA
    )
    store = BucketStore(spark, str(tmp_path), block_bytes=2000)
    store.write(objects_df)
    stored_files = store.open_text(objects_df.drop("content"))
    for files in (stored_files, from_contents(objects_df, block_lines=200)):
        partition_counts = collect_rows(
            parse_file_lines(files).groupBy(spark_partition_id()).count()
        )
        assert sum(count for _, count in partition_counts) == 5000
        assert max(count for _, count in partition_counts) < 2500
