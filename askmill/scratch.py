"""Scratch storage for intermediate results, in a folder shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from askmill.files import HadoopFileSystem
from askmill.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cleanup callbacks of each open ``scratch_scope``, innermost last.
_scopes: list[ExitStack] = []


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and warehouses that this process created inside the block.

    A report's DataFrame may read from them, so consume its result before the block ends.
    """
    with ExitStack() as stack:
        _scopes.append(stack)
        stack.callback(_scopes.pop)
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Run ``cleanup`` when the innermost ``scratch_scope`` exits. Outside any scope, it is never called."""
    if _scopes:
        _scopes[-1].callback(cleanup)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``."""
    folder = f"{get_shared_folder(spark)}/askmill-{purpose}-{uuid.uuid4().hex}"

    def delete_folder() -> None:
        fs, path = HadoopFileSystem(spark).locate(folder)
        fs.delete(path, True)

    register_cleanup(delete_folder)
    return folder


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark, "step")
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_shuffles(rows: DataFrame) -> DataFrame:
    """Run the upstream shuffles now and return an equivalent DataFrame whose jobs reuse the shuffle files.

    Nothing else is stored, and lost partitions are recomputed. This is equivalent to
    ``createDataFrame(rows.rdd, rows.schema)`` without the row conversion.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="askmill-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")
