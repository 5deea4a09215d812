"""PCA whitening: project embeddings onto their principal components, each scaled to unit variance.

The centred rows form a distributed ``BlockMatrix``. Its transpose times itself is the scatter matrix, which
is small enough to decompose locally. Multiplying the centred rows by the whitening matrix projects them.

A vector is valid if it is non-null, non-empty, contains only finite values, and has the most common length
among such vectors (the shortest on ties). Invalid rows are excluded from both the fit and the output.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    forall,
    lit,
    posexplode,
    size,
    struct,
)

from askmill.files import HadoopFileSystem
from askmill.llm.row_blocks import BLOCK_VALUES, build_centred_blocks, blocks_to_rows


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors with per-dimension ``sums``, using population variance.

    ``matrix`` has one column per component, by descending variance: the unit eigenvector, signed so that its
    largest entry is positive, divided by its standard deviation. ``explained`` holds the explained variance ratios.
    ``identity_error`` is the measured maximum deviation of the whitened training covariance from the identity.
    """

    count: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float
    block_values: int = BLOCK_VALUES

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file so that later batches and queries can be projected into the same space."""
        HadoopFileSystem(spark).write_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model without loss of precision. Raise ``ValueError`` if the file is missing or truncated."""
        if not (model_data := HadoopFileSystem(spark).read_json(path)):
            raise ValueError(f"No whole whitening model is at {path}.")
        return cls(
            **model_data
            | {
                name: np.array(model_data[name], float)
                for name in ("sums", "matrix", "explained")
            }
        )

    def transform(
        self, df: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Return the valid rows with all their columns, adding the whitened vector as ``output``.

        An existing ``output`` column is replaced. Duplicate rows are preserved, no id column is required, and
        empty input gives empty output.
        """
        vector = col(column).cast("array<double>")
        valid_df = df.filter(is_finite(vector) & (size(vector) == len(self.sums)))
        if not self.matrix.size:
            return valid_df.withColumn(output, F.array().cast("array<double>"))
        # Use a boolean placeholder for the output column to avoid carrying data that will be overwritten.
        passthrough = struct("*").withField(f"`{output}`", lit(True))
        vectors_df = valid_df.select(
            vector.alias("vector"), passthrough.alias("carried")
        )
        centred_matrix = build_centred_blocks(
            vectors_df, self.sums / self.count, self.block_values
        )
        projected_df = blocks_to_rows(
            centred_matrix.times(self.matrix).blocks.join(
                centred_matrix.blocks.drop("matrix"), "number"
            )
        )
        return projected_df.select(
            col("carried").withField(f"`{output}`", col("values")).alias("row")
        ).select("row.*")


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> Whitening:
    """Fit a whitening model on all valid vectors, including duplicates. Keep all components by default.

    Zero-variance directions cannot be whitened and are dropped, so there are fewer components than
    vectors, and none for a single vector or empty input. For directions with equal variance, any
    orthogonal basis may be returned.
    """
    vectors_df = df.select(col(column).cast("array<double>").alias("vector")).filter(
        is_finite(col("vector"))
    )
    count, sums = _compute_column_sums(vectors_df)
    empty_model = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if count < 2:
        return empty_model
    valid_df = vectors_df.filter(size("vector") == len(sums)).withColumn(
        "carried", lit(True)
    )
    centred_matrix = build_centred_blocks(valid_df, sums / count, block_values)

    covariance = centred_matrix.scatter() / count
    variances, eigenvectors = (
        np.flip(array, -1) for array in np.linalg.eigh(covariance)
    )
    # Variances below the threshold are rounding error from the eigendecomposition or the centring.
    tolerance = len(sums) * np.finfo(float).eps
    nonzero_indices = np.flatnonzero(
        variances
        > tolerance * variances[0] + (tolerance * np.abs(sums / count).max()) ** 2
    )
    variances = variances[nonzero_indices[:components]]
    eigenvectors = eigenvectors[:, nonzero_indices[:components]]
    if not len(variances):
        return empty_model
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    matrix = eigenvectors * signs / np.sqrt(variances)
    identity_error = np.abs(
        centred_matrix.times(matrix).scatter() / count - np.eye(len(variances))
    ).max()
    return Whitening(
        count,
        sums,
        matrix,
        variances / np.trace(covariance),
        float(identity_error),
        block_values,
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its values are finite. Spark orders NaN above infinity."""
    return (size(vector) > 0) & forall(vector, lambda x: F.abs(x) < float("inf"))


def _compute_column_sums(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and sum of the vectors with the most common length. Each task shuffles one row per dimension."""
    exploded_df = vectors_df.select(
        size("vector").alias("length"), posexplode("vector").alias("dimension", "entry")
    )
    dimension_stats = exploded_df.groupBy("length", "dimension").agg(
        F.count("*").alias("count"), F.sum("entry").alias("sum")
    )
    ordered_sums = array_sort(collect_list(struct("dimension", "sum")))["sum"]
    length_stats = dimension_stats.groupBy("length", "count").agg(
        ordered_sums.alias("sums")
    )
    most_common = length_stats.orderBy(desc("count"), "length").first()
    return (
        (most_common["count"], np.array(most_common["sums"]))
        if most_common
        else (0, np.zeros(0))
    )
