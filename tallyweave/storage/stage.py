"""Output directories for resumable jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyweave.storage import paths

_SOURCE_MARKER = "_SOURCE"
_FINISHED_MARKER = "_FINISHED"
_MAX_SOURCE_BYTES = 1 << 16


class Stage:
    """An output `folder` derived from `source`, with the source path recorded in a marker file.

    Raises `FileExistsError` if the directory exists without the marker, or `ValueError` if the
    marker records a different source. In both cases the directory is left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str):
        self._spark = spark
        self._folder = folder
        self._source = paths.qualify(spark, source)
        marker_path = paths.join(folder, _SOURCE_MARKER)
        if not paths.exists(spark, marker_path):
            paths.require_not_exists(spark, folder)
        elif (
            recorded_source := paths.read_small_file(
                spark, marker_path, _MAX_SOURCE_BYTES
            )
        ) != self._source:
            raise ValueError(
                f"{folder} was made from {recorded_source}, not from {self._source}"
            )

    @property
    def is_finished(self) -> bool:
        """Whether the output has been fully written."""
        return paths.exists(self._spark, paths.join(self._folder, _FINISHED_MARKER))

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a hidden staging path. On success, move it to the output path and mark the stage finished."""
        with paths.new_output(self._spark, self._folder, replace=True) as staging_path:
            yield staging_path
            paths.write_small_file(
                self._spark, paths.join(staging_path, _SOURCE_MARKER), self._source
            )
        paths.write_small_file(self._spark, paths.join(self._folder, _FINISHED_MARKER))
