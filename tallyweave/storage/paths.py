"""Path operations on any file system that Spark supports: local, HDFS or an object store.

These helpers never delete data. Replaced output is renamed to a backup in the same parent directory.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def join(base: str, *names: str) -> str:
    """Append `names` to a path or URI."""
    return posixpath.join(base, *names)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_not_exists(spark: SparkSession, *outputs: str | None) -> None:
    """Fail fast with `FileExistsError` if any path in `outputs` already exists."""
    for output in outputs:
        if output is not None and exists(spark, output):
            raise FileExistsError(f"output path already exists: {output}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str, max_bytes: int) -> str:
    """Read a UTF-8 config file. Raise `ValueError` without loading it if it exceeds `max_bytes`."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} are allowed")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a UTF-8 file and any missing parent directories. Fail if the file exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has a success marker, indicating a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a success marker to `folder` if missing, since some output committers do not write one."""
    if not is_complete(spark, folder):
        write_small_file(spark, join(folder, SUCCESS_MARKER))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move `source` to `target`, which must not exist."""
    require_not_exists(spark, target)
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_to_backup(spark: SparkSession, path: str, reason: str) -> None:
    """Move `path`, if it exists, to the hidden sibling `_NAME.REASON-ID`."""
    if exists(spark, path):
        backup_path = _hidden_sibling_path(path, reason)
        rename(spark, path, backup_path)
        logger.info("kept the %s %s as %s", reason, path, backup_path)


@contextmanager
def new_output(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield the directory to write to for output destined for `path`.

    Existing output raises `FileExistsError` unless `replace` is set. With `replace`, output goes to
    a sibling staging directory that is renamed only on success, so a failed write leaves the old
    output in place. The old output is backed up as `_NAME.replaced-ID`.
    """
    if not replace:
        require_not_exists(spark, path)
        yield path
        return
    staging_path = _hidden_sibling_path(path, "pending")
    yield staging_path
    move_to_backup(spark, path, "replaced")
    rename(spark, staging_path, path)


def _hidden_sibling_path(path: str, reason: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, f"_{name}.{reason}-{uuid.uuid4().hex[:12]}")
