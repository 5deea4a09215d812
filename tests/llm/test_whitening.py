import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from askmill.llm import queries, row_blocks
from askmill.llm.whitening import Whitening, fit_whitening
from tests.llm.corpus import bag, with_conflicting_columns
from tests.test_recovery import simulate_executor_loss


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    )


def reference_whitening(
    fit_vectors: np.ndarray, vectors: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened ``vectors`` and explained variance ratios, using an SVD of ``fit_vectors``."""
    _, singular_values, principal_axes = np.linalg.svd(
        fit_vectors - fit_vectors.mean(axis=0), full_matrices=False
    )
    projected = (
        (vectors - fit_vectors.mean(axis=0))
        @ principal_axes[:num_components].T
        / singular_values[:num_components]
        * np.sqrt(len(fit_vectors))
    )
    return projected, (singular_values**2 / np.sum(singular_values**2))[:num_components]


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign(np.sum(actual * expected, axis=0)), expected, atol=1e-6
    )


def test_multi_block_fit_with_large_mean_matches_local_svd_and_survives_executor_loss(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = 1e6 + rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))
    df = embeddings(spark, list(enumerate(matrix.tolist())))
    model = fit_whitening(df, block_values=6 * 11)
    expected, explained_variance = reference_whitening(matrix, matrix, 6)
    result_df = model.transform(df)
    assert result_df.columns == [*df.columns, "whitened"]
    rows_before_loss = result_df.collect()
    assert_close_up_to_sign(
        np.array([row.whitened for row in sorted(rows_before_loss)]), expected
    )
    assert (
        model.explained == pytest.approx(explained_variance)
        and model.identity_error < 1e-9
    )
    simulate_executor_loss(spark)
    assert bag(result_df.collect()) == bag(rows_before_loss)


@pytest.mark.parametrize("components", [0, 2])
def test_saved_model_round_trips_and_truncated_file_is_rejected(
    spark, tmp_path, components
):
    rng = np.random.default_rng(1)
    model_path = tmp_path / "model.json"
    model = Whitening(
        7,
        rng.normal(size=3),
        rng.normal(size=(3, components)),
        np.ones(components),
        1e-16,
    )
    model.save(spark, str(model_path))
    np.testing.assert_equal(vars(Whitening.load(spark, str(model_path))), vars(model))
    (tmp_path / "cut.json").write_text(model_path.read_text()[:-1])
    with pytest.raises(ValueError, match="cut.json"):
        Whitening.load(spark, str(tmp_path / "cut.json"))


def test_projection_limits_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 4)
    df = spark.range(0, 256, numPartitions=2).selectExpr(
        "array(double(id)) AS vector", "id AS carried"
    )
    product = row_blocks.build_centred_blocks(df, np.zeros(1), block_values=1).times(
        np.ones((1, 1))
    )
    partition_sizes = [
        row["count"]
        for row in product.blocks.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 256 and max(partition_sizes) == 4


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_rows = [
        (1, [1.0, 1.0, 5.0]),
        (1, [1.0, 1.0, 5.0]),
        (None, [3.0, 3.0, 5.0]),
        (2, [3.0, 3.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [1.0, float("nan"), 0.0],
        [float("-inf"), 1.0, 0.0],
        [1.0, 0.0],
    ]
    df = embeddings(spark, [*valid_rows, *enumerate(invalid_vectors, 10)]).withColumn(
        "whitened", lit("extra")
    )
    model = fit_whitening(df, components=2)
    actual = [
        (row.vec_id, *np.round(row.whitened, 9))
        for row in model.transform(df).collect()
    ]
    assert sorted(actual, key=str) == [(1, -1), (1, -1), (2, 1), (None, 1)]
    assert (model.count, *model.explained) == pytest.approx((4, 1))
    assert model.transform(embeddings(spark, [])).count() == 0


@pytest.mark.parametrize("size", [0, 1, 3])
def test_zero_variance_input_has_no_components(spark, size):
    df = embeddings(spark, [(1, [0.1, 0.7])] * size)
    assert [row.whitened for row in fit_whitening(df).transform(df).collect()] == [
        []
    ] * size


def test_report_deduplicates_vectors_before_fitting(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    duplicates_df = sample_df.where("vec_id < 40").withColumn(
        "vec_id", -1 - col("vec_id")
    )
    rows = sorted(sample_df.union(duplicates_df).collect())
    invalid_rows = [(-100, None), (-101, [float("nan")] * 64)]
    embeddings(spark, [*rows, *invalid_rows]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized = np.floor(256 * np.array([row.embedding for row in rows])).astype(
        np.int64
    )
    fit_vectors = np.unique(quantized, axis=0)
    expected, explained_variance = reference_whitening(fit_vectors, quantized, 4)

    report = (
        queries.whitened_components(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    columns = {name: report[name].to_numpy().reshape(len(rows), 4) for name in report}
    assert (columns["vec_id"].T == [row.vec_id for row in rows]).all() and (
        columns["component"] == [1, 2, 3, 4]
    ).all()
    assert (columns["n"] == len(fit_vectors)).all() and (
        columns["identity_error"] < 1e-9
    ).all()
    assert (
        columns["deviation"].T
        == np.sum((len(fit_vectors) * quantized - fit_vectors.sum(axis=0)) ** 2, axis=1)
    ).all()
    assert_close_up_to_sign(columns["whitened"], expected)
    np.testing.assert_allclose(
        columns["explained"], np.tile(explained_variance, (len(rows), 1))
    )
