"""A keyed changelog sink that a stream updates by writing only changed rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from askmill.files import HadoopFileSystem
from askmill.operators.ranking import latest_per_key

BATCH_ID = "batch_id"

# Snapshots alternate between two directories, so the previous one stays readable while the next is written.
_SUMMARIES = ("summary_a", "summary_b")
_LAST_BATCH = "_last_batch"
_KEY_RANGE = "key_range"


class ChangeLog:
    """Stores one directory of changed rows per batch. For each key, the row from the latest batch is current.

    A replayed batch overwrites its own directory, which makes the sink exactly-once. Every
    ``summary_every`` batches the log is compacted into a full snapshot, so readers load one snapshot
    plus the later batches. Batch directories are reused after two snapshots, which bounds storage.

    With ``range_width``, the first key must be numeric, and rows are partitioned into key ranges of
    that width. Key lookups then scan only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str,
        summary_every: int = 50,
        range_width: int | None = None,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._keys = keys
        self._schema = f"{schema}, {BATCH_ID} bigint"
        self._summary_every = summary_every
        self._range = (
            expr(f"`{keys[0]}` div {range_width}").alias(_KEY_RANGE)
            if range_width
            else None
        )

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. ``changes_df`` must have at most one row per key."""
        batch_df = changes_df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        self._write(
            batch_df, f"changes/{batch_id % (2 * self._summary_every + 1)}", batch_id
        )
        if (batch_id + 1) % self._summary_every == 0:
            self._summarise(batch_id)

    def changes(self) -> DataFrame:
        """Return the changes from at least the last ``2 * summary_every`` batches, with their ``batch_id``."""
        return self._read(self._batches(after=-1, before=math.inf))

    def current(
        self, before: float = math.inf, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        ``before`` limits the result to batches preceding a recent batch ID, and ``of`` limits it to
        the keys in that DataFrame.
        """
        snapshot_batch_id, snapshot_dirs = self._last_summary(before)
        subdirs = snapshot_dirs + self._batches(snapshot_batch_id, before)
        if of is None:
            df = self._read(subdirs)
        else:
            df = self._read(self._ranges_of(of, subdirs)).join(
                of, list(self._keys), "left_semi"
            )
        return latest_per_key(df, self._keys, [BATCH_ID]).drop(BATCH_ID)

    def _summarise(self, batch_id: int) -> None:
        snapshot_batch_id, snapshot_dirs = self._last_summary(before=batch_id)
        df = self._read(
            snapshot_dirs + self._batches(snapshot_batch_id, before=batch_id + 1)
        )
        inactive_dir = next(name for name in _SUMMARIES if name not in snapshot_dirs)
        self._write(latest_per_key(df, self._keys, [BATCH_ID]), inactive_dir, batch_id)

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        if self._range is None:
            writer = df.write
        else:
            writer = (
                df.select("*", self._range)
                .hint("rebalance", _KEY_RANGE)
                .write.partitionBy(_KEY_RANGE)
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self._folder}/{subdir}"
        )
        self._files.write_text(f"{self._folder}/{subdir}/{_LAST_BATCH}", str(batch_id))

    def _last_batches(self, subdirs: Sequence[str]) -> list[tuple[int, str]]:
        """Return ``(last batch ID, directory)`` for each of ``subdirs`` that has a commit marker."""
        markers = {
            subdir: self._files.read_text(f"{self._folder}/{subdir}/{_LAST_BATCH}")
            for subdir in subdirs
        }
        return [(int(marker), subdir) for subdir, marker in markers.items() if marker]

    def _last_summary(self, before: float) -> tuple[int, list[str]]:
        """Return the last batch ID and directory of the latest committed snapshot, or ``(-1, [])`` if none exists."""
        return max(
            [
                (batch_id, [subdir])
                for batch_id, subdir in self._last_batches(_SUMMARIES)
                if batch_id < before
            ],
            default=(-1, []),
        )

    def _batches(self, after: int, before: float) -> list[str]:
        subdirs = [
            f"changes/{name}"
            for name in self._files.names(f"{self._folder}/changes")
            if name.isdigit()
        ]
        return [
            subdir
            for batch_id, subdir in self._last_batches(subdirs)
            if after < batch_id < before
        ]

    def _ranges_of(self, keys_df: DataFrame, subdirs: list[str]) -> list[str]:
        """Return the partition directories under ``subdirs`` that may contain the keys in ``keys_df``."""
        if self._range is None or not subdirs:
            return subdirs
        partitions = {
            f"{_KEY_RANGE}={range_id}"
            for (range_id,) in keys_df.select(self._range).distinct().collect()
        }
        return [
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in self._files.names(f"{self._folder}/{subdir}")
            if name in partitions
        ]

    def _read(self, subdirs: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*[f"{self._folder}/{subdir}" for subdir in subdirs])
