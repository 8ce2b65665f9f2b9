"""SparkSession helpers. All library functions also work with a caller-provided session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many plans, so enlarge the codegen cache and disable per-expression call site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maximum compressed input bytes per task in `small_tasks`.
_TASK_BYTES = 8 << 20


class Setting(NamedTuple):
    """An integer tuning option read from the session config."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Target number of input rows per shuffle partition in `small_tasks`.
TASK_ROWS = Setting("spark.tallyweave.taskRows", 750_000)


def build_session(
    app_name: str = "tallyweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_tasks(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes and scale the shuffle partition count for `num_rows` narrow rows.

    Spark sizes tasks by compressed bytes. A row of two short IDs is about 20 times larger in a sort or hash
    table, so default-sized tasks would spill. Session settings that already give smaller partitions are preserved.
    """
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(num_rows / TASK_ROWS.value(spark))
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.parquet.compression.codec": "zstd",
    }
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    for key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        settings[key] = str(
            min(_TASK_BYTES, parse_byte_size(spark.conf.get(key, str(_TASK_BYTES))))
        )
    return temporary_settings(spark, settings)
