"""Directory listing and partition path utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

Partition = tuple[str | int | None, ...]

# Spark's partition path encoding: the placeholder for null and the characters it escapes.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def join_path(root: str, *parts: str) -> str:
    """Append `parts` to `root`, ignoring a trailing slash."""
    return "/".join([root.rstrip("/"), *parts])


def partition_path(root: str, columns: Sequence[str], values: Partition) -> str:
    """Build a partition path. Passing fewer values than columns gives a parent directory."""
    return join_path(
        root,
        *(
            f"{name}={_escape_partition_value(value)}"
            for name, value in zip(columns, values)
        ),
    )


def partition_values(relative_path: str) -> Partition:
    """The values in a path like `ingest_date=2024-03-01/ingest_hour=07`, as text."""
    escaped_values = (part.partition("=")[2] for part in relative_path.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in escaped_values
    )


def full_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Check `folder` recursively for any file that Spark would read, including empty files."""
    entries = _glob(spark, join_path(folder, "[^_.]*"))
    return any(
        entry.isFile() or has_files(spark, entry.getPath().toString())
        for entry in entries
    )


def list_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the paths under `root` that match a glob, sorted and relative to `root`."""
    matches = (
        entry.getPath().toString() for entry in _glob(spark, join_path(root, pattern))
    )
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
    )


def list_partitions(
    spark: SparkSession, root: str, columns: Sequence[str]
) -> list[Partition]:
    """List the partition values under `root` as strings, without listing data files."""
    pattern = "/".join(f"{name}=*" for name in columns)
    return [partition_values(path) for path in list_paths(spark, root, pattern)]


def partition_columns(spark: SparkSession, root: str) -> list[str]:
    """Infer the partition columns from the directories under `root`, outermost first."""
    columns = []
    while matches := _glob(spark, join_path(root, "*=*")):
        partition_dir = matches[0].getPath().getName()
        columns.append(partition_dir.partition("=")[0])
        root = join_path(root, partition_dir)
    return columns


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory written by this run to `target`, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename newly written part files in `folder` so their extension matches their format."""
    for name in list_paths(spark, folder, f"part-*{old}"):
        move(
            spark,
            join_path(folder, name),
            join_path(folder, name.removesuffix(old) + new),
        )


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a unique staging path under `root` that is hidden from readers and deleted on exit."""
    path = join_path(root, f"_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, since overwriting `target` would corrupt `source`."""
    parent, child = sorted(
        join_path(full_path(spark, path), "") for path in (source, target)
    )
    if child.startswith(parent):
        raise ValueError(f"{target} must lie apart from {source}")


def is_stream_sink(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is a streaming file sink, where readers only see files in its log."""
    return exists(spark, join_path(root, "_spark_metadata"))


def reject_stream_sink(spark: SparkSession, root: str) -> None:
    """Raise if `root` is a streaming file sink, since readers would never see batch writes."""
    if is_stream_sink(spark, root):
        raise ValueError(
            f"{root} is written by a stream; batch jobs need a folder of their own"
        )


def reject_batch_output(spark: SparkSession, root: str) -> None:
    """Raise if `root` holds batch output, which a streaming file sink would hide from readers."""
    if has_files(spark, root) and not is_stream_sink(spark, root):
        raise ValueError(
            f"{root} holds batch output; a stream needs a folder of its own"
        )


def _escape_partition_value(value: str | int | None) -> str:
    if value is None or value == "":
        return NULL_PARTITION
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
