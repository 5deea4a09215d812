"""Helpers for reading file source streams and starting streaming queries."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askmill.session import configure
from askmill.sources.schemas import SCHEMAS
from askmill.sources.warehouse import Warehouse


def read_source_stream(
    spark: SparkSession, path: str, source_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the source's declared schema."""
    reader = configure(spark).readStream.schema(SCHEMAS[source_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise it
    processes the available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{warehouse.root}/streams/progress/{job_name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def output_folder(warehouse: Warehouse, name: str) -> str:
    """Return the output directory of a streaming job."""
    return f"{warehouse.root}/streams/{name}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of narrow rows, emitting each row in the micro-batch where it first appears."""

    # Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a row would be
    # shuffled to one task. Deduplicating within each Arrow batch first leaves only a few.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
