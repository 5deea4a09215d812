"""Shared Spark execution helpers for Arrow text batches and materializing intermediate results."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from askmill.files import HadoopFileSystem
from askmill.scratch import new_scratch_folder, get_shared_folder

# Bytes of text a task processes at a time. Its working arrays take a few dozen times as much memory.
CHUNK_BYTES = 4 * 2**20

# This smaller size is just as fast when nothing is aggregated across texts.
SMALL_CHUNK_BYTES = 2**20

CODE_ARCHIVE = "askmill-llm.zip"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default Parquet checks sizes only every 100 rows and reads thousands at once: too many for megabyte-sized rows.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}

Kept = TypeVar("Kept")

# Per-worker cache of one large object, keyed by factory and arguments. It is idle if unused since the last release.
_active_cache: dict[tuple, object] = {}
_idle_cache: dict[tuple, object] = {}


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def row_key() -> Column:
    """Return a hash key that distinguishes rows with different text but the same or a null ``doc_id``."""
    return xxhash64(col("doc_id").cast("long"), "text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], schema: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a chunked UDF. Its first argument must be the text column."""
    prepare_workers(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0], SMALL_CHUNK_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # The UDF is deterministic, but without this flag Spark re-evaluates it for each filter on its result.
    return arrow_udf(apply_in_chunks, schema).asNondeterministic()


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    text: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches that each hold about ``size`` bytes of the ``text`` column."""
    prepare_workers(rows.sparkSession)

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[text], size):
                yield func(batch[chunk])
        release_memory()

    return rows.mapInArrow(apply_in_chunks, schema)


def get_worker_cached(factory: Callable[..., Kept], *args) -> Kept:
    """Return ``factory(*args)``, cached on the worker until a task does not use it or requests a different key."""
    key = factory, *args
    if key not in _active_cache:
        cached = _idle_cache.get(key)
        _active_cache.clear()
        _idle_cache.clear()
        _active_cache[key] = factory(*args) if cached is None else cached
    return _active_cache[key]


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    _idle_cache.clear()
    _idle_cache.update(_active_cache)
    _active_cache.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide an array into even chunks of about ``size`` bytes, never splitting a text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = int(ends[-1]) if len(ends) else 0
    split_points = (
        np.flatnonzero(np.diff(ends * round(total_bytes / size) // (total_bytes + 1)))
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by an integer key column wherever the key changes."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
        ):
            yield int(keys[start]), batch[start:end]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by an integer key column into one lazy iterator per key."""
    return (
        map(itemgetter(1), group)
        for _, group in groupby(split_batches_by_key(batches, key), itemgetter(0))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Concatenate batches until they reach ``size`` bytes. Yield each result and whether it is the entire input."""
    buffer = []
    buffered_bytes = 0
    is_only_batch = True
    for batch in batches:
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer), False
            buffer = []
            buffered_bytes = 0
            is_only_batch = False
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer), is_only_batch


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def pack_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the key of each run of equal keys, and each column packed into one binary block per run.

    Spark shuffles these blocks many times faster than one row per value.
    """
    run_starts = np.flatnonzero(run_start_mask(keys))

    def pack_column(column: np.ndarray) -> pa.Array:
        offsets = np.append(run_starts, len(keys)) * column[:1].nbytes
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column.ravel())]
        return pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers).cast(
            pa.binary()
        )

    return keys[run_starts], list(map(pack_column, columns))


def unpack_blocks(blocks: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary blocks from ``pack_by_key`` into a single flat array."""
    return np.frombuffer(b"".join(blocks.to_pylist()), dtype)


def store(
    rows: DataFrame, large_rows: bool = False, folder: str | None = None
) -> DataFrame:
    """Materialize a DataFrame in a shared folder, by default a new one, and delete its shuffle files immediately."""
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark, "step")
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.mode("overwrite").options(
            **_LARGE_ROW_OPTIONS if large_rows else {}
        ).parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(folder)


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application.

    Also cap Arrow batches at ``CHUNK_BYTES``, unless the session already configures a limit.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, CHUNK_BYTES)
    sc = spark.sparkContext
    if any(file.endswith(CODE_ARCHIVE) for file in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which the launcher has already shipped to the executors.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    fs = HadoopFileSystem(spark)
    path = fs.absolute(
        f"{get_shared_folder(spark)}/askmill-code-{sc.applicationId}/{CODE_ARCHIVE}"
    )
    fs.write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
