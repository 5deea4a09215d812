"""Spark session configuration and shuffle partition tuning."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# True if the user has not set the shuffle partition count, so this library may tune it.
SIZE_SHUFFLES_SETTING = "spark.askmill.sizeShuffles"

# This much Parquet expands to a few hundred megabytes of rows, which a task can sort without spilling.
INPUT_BYTES_PER_PARTITION = 64 * 2**20

# With more partitions than this, shuffle blocks get so small that spilling is cheaper.
MAX_SHUFFLE_PARTITIONS = 20_000

SETTINGS = {
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming queries never expire state, so it must be stored on disk and checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LOCAL_MODE_SETTINGS = {
    # Listing a few hundred local monthly partitions on the driver is faster than starting a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.hive.gatherFastStats": "false",
    # Use every core to write 180 monthly partitions, even when the rows would fit in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
}


def build_session(master: str | None = None, app_name: str = "askmill") -> SparkSession:
    """Get or create a configured session. Under ``spark-submit``, leave ``master`` to the launcher."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's default settings without overriding any that the user has set."""
    if spark.conf.get(SIZE_SHUFFLES_SETTING, None) is not None:
        return spark
    settings = dict(SETTINGS)
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        settings |= LOCAL_MODE_SETTINGS | {SHUFFLE_PARTITIONS_SETTING: cores}
    else:
        settings[SHUFFLE_PARTITIONS_SETTING] = max(shuffle_partitions(spark), 2 * cores)
    defaults_to_apply = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults_to_apply.items():
        spark.conf.set(key, value)
    spark.conf.set(
        SIZE_SHUFFLES_SETTING, SHUFFLE_PARTITIONS_SETTING in defaults_to_apply
    )
    return spark


def tune_shuffle_partitions(
    spark: SparkSession, input_bytes: Callable[[], int]
) -> None:
    """Increase the shuffle partition count to match the size of the Parquet input.

    Spark coalesces small partitions but never adds any, so the count has to suit the largest input.
    If the user has set the count, it is left unchanged and ``input_bytes`` is not called.
    """
    if configure(spark).conf.get(SIZE_SHUFFLES_SETTING) == "true":
        target_partitions = min(
            math.ceil(input_bytes() / INPUT_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
        )
        if target_partitions > shuffle_partitions(spark):
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, target_partitions)


def with_tuned_shuffle_partitions(scan_df: DataFrame) -> DataFrame:
    """Tune shuffle partitions for a plain file scan and return it. Spark knows its size from the file listing."""
    tune_shuffle_partitions(scan_df.sparkSession, partial(estimated_bytes, scan_df))
    return scan_df


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is exact for a plain file scan and far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for landed files and tables: the user's setting, or Zstandard by default.

    Every layer stores the full text, which is over a third smaller with Zstandard than with Spark's default, Snappy.
    """
    return spark.conf.get(PARQUET_CODEC_SETTING, None) or "zstd"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
