"""Represent a tall, mean-centred matrix as an MLlib ``BlockMatrix`` for scatter matrix and projection products.

When multiplying, MLlib sends all blocks for one cell of the output grid to a single task. A tall matrix has
few such cells, so both products use a layout that gives each task roughly ``BLOCKS_PER_TASK`` blocks.
The blocks stay in the JVM; only their coordinates pass through the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from askmill.llm.execution import prepare_workers, store
from askmill.llm.words import matrix_to_list_array

# Approximate number of values per block (1 MB).
BLOCK_VALUES = 2**17
BLOCKS_PER_TASK = 32

# Number of low bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class RowBlocks:
    """A matrix stored in ``blocks(number, matrix)`` as ``count`` row blocks of ``width`` columns, indexed from 0.

    A block may have fewer than ``height`` rows, which is equivalent to zero padding for both products.
    """

    blocks: DataFrame
    count: int
    height: int
    width: int

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``, splitting the sum over rows across tasks."""
        block_matrix = self._in_grid(columns=1)
        num_splits = self._tasks()
        # PySpark's ``multiply`` does not expose the split count and would run the whole sum in a single task.
        product = block_matrix.transpose()._java_matrix_wrapper.call(
            "multiply", block_matrix._java_matrix_wrapper._java_model, num_splits
        )
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def times(self, factor: np.ndarray) -> "RowBlocks":
        """Right-multiply by a small local matrix, preserving block indices.

        The blocks are arranged in a square grid and multiplied by a block-diagonal matrix that repeats ``factor``.
        """
        grid_size = math.isqrt(self.count) or 1
        width = factor.shape[1]
        spark = self.blocks.sparkSession
        dense_factor = DenseMatrix(*factor.shape, factor.ravel("F"))
        factor_df = spark.createDataFrame(
            [(dense_factor,)], StructType().add("matrix", MatrixUDT())
        )
        replicated_df = factor_df.select(
            explode(sequence(lit(0), lit(grid_size - 1))).alias("place"), "matrix"
        )
        diagonal_df = replicated_df.repartition(self._tasks(), "place").select(
            "place", "place", "matrix"
        )
        product = self._in_grid(grid_size).multiply(
            _to_block_matrix(diagonal_df, factor.shape, (grid_size, grid_size))
        )
        product_df = callMLlibFunc(
            "getMatrixBlocks", product._java_matrix_wrapper._java_model
        ).toDF("place", "matrix")
        block_index = col("place._1").cast("long") * grid_size + col("place._2")
        return RowBlocks(
            product_df.select(block_index.alias("number"), "matrix"),
            self.count,
            self.height,
            width,
        )

    def _tasks(self) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.count / BLOCKS_PER_TASK), min(self.count, parallelism), 1
        )

    def _in_grid(self, columns: int) -> BlockMatrix:
        grid_df = self.blocks.select(
            floor(col("number") / columns), col("number") % columns, "matrix"
        )
        return _to_block_matrix(
            grid_df,
            (self.height, self.width),
            (math.ceil(self.count / columns) or 1, columns),
        )


def build_centred_blocks(
    rows: DataFrame, mean: np.ndarray, block_values: int = BLOCK_VALUES
) -> RowBlocks:
    """Centre ``rows(vector, carried)`` and group them into indexed blocks within each partition, without a shuffle.

    Each block has a ``matrix`` and a ``carried`` array with one passthrough value per row.
    """
    prepare_workers(rows.sparkSession)
    height = max(1, block_values // len(mean))
    schema = (
        StructType()
        .add("matrix", MatrixUDT())
        .add("carried", ArrayType(rows.schema["carried"].dataType))
    )
    unindexed_blocks = rows.mapInArrow(
        partial(_make_blocks, mean=mean, height=height), schema
    )
    # Materialize so that each block's rows and index stay stable under recomputation.
    blocks = store(
        unindexed_blocks.withColumn("id", monotonically_increasing_id()),
        large_rows=True,
    )
    partition_id = shiftright("id", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(blocks.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
        ]
    )
    block_index = from_json(lit(str(offsets.tolist())), "array<long>")[
        partition_id
    ] + col("id") % (1 << _ROW_INDEX_BITS)
    return RowBlocks(
        blocks.select(block_index.alias("number"), "matrix", "carried"),
        int(offsets[-1]),
        height,
        len(mean),
    )


def blocks_to_rows(blocks: DataFrame) -> DataFrame:
    """Explode ``blocks(matrix, carried)`` into ``(carried, values)`` rows. Expects column-major MLlib products."""
    entries = unwrap_udt("matrix")["values"].alias("entries")
    schema = StructType().add("carried", blocks.schema["carried"].dataType.elementType)
    return blocks.select("carried", entries).mapInArrow(
        _split_blocks, schema.add("values", ArrayType(DoubleType()))
    )


def _to_block_matrix(
    blocks: DataFrame, block_shape: tuple[int, int], grid_shape: tuple[int, int]
) -> BlockMatrix:
    """Build a ``BlockMatrix`` from three columns: block row index, block column index and matrix."""
    coordinates = struct(col("row").cast("long"), col("column").cast("long"))
    shape = (size * count for size, count in zip(block_shape, grid_shape))
    grid_df = blocks.toDF("row", "column", "matrix").select(coordinates, "matrix")
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", grid_df, *block_shape, *shape), *block_shape
    )


def _make_blocks(
    batches: Iterable[pa.RecordBatch], mean: np.ndarray, height: int
) -> Iterator[pa.RecordBatch]:
    matrix_type = to_arrow_type(MatrixUDT())
    for batch in batches:
        for start in range(0, len(batch), height):
            rows = batch[start : start + height]
            centred = rows["vector"].flatten().to_numpy().reshape(len(rows), -1) - mean
            # MatrixUDT fields for a dense, row-major matrix.
            udt_fields = {
                "type": 1,
                "numRows": len(rows),
                "numCols": len(mean),
                "isTransposed": True,
            }
            matrix = pa.array([udt_fields | {"values": centred.ravel()}], matrix_type)
            passthrough = pa.ListArray.from_arrays([0, len(rows)], rows["carried"])
            yield pa.record_batch({"matrix": matrix, "carried": passthrough})


def _split_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for passthrough, entries in zip(batch["carried"], batch["entries"]):
            # MLlib stores products in column-major order.
            values = entries.values.to_numpy().reshape(-1, len(passthrough)).T
            yield pa.record_batch(
                {"carried": passthrough.values, "values": matrix_to_list_array(values)}
            )
