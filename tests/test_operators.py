"""Test the generic operators against brute-force reference results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from askmill.operators.joins import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    salt_lookup,
    salt_rows,
)
from askmill.operators.lists import explode_delimited
from askmill.operators.ranking import latest_per_key, row_number_by_key, top_n_per_group
from askmill.operators.windows import (
    skew_aware_window,
    max_preceding,
    median_with_counts,
    range_partitioned_window,
    salted_range_partition,
    sum_preceding,
    sum_over_group,
)
from tests.comparison import to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, step, value) rows with a hot key, a hot null key, low-frequency keys and null values."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 2 + list("abcdefg")
    return [
        (rng.choice(keys), step, rng.choice([None, *range(-5, 40)]))
        for step in range(900)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, step long, value long")


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_hot_keys(df, condition: str) -> HotKeys:
    """Mark the keys matching a condition as hot, to simulate skew in a much larger dataset."""
    hashes = df.filter(condition).select(xxhash64("key")).distinct().collect()
    return HotKeys({key_hash: 4 for (key_hash,) in hashes})


@pytest.mark.parametrize("hot", ["true", "key = 'hot' OR key IS NULL", "false"])
def test_skew_aware_window_matches_brute_force_for_any_hot_keys(
    skewed, skewed_rows, hot
):
    measures = {
        "before": sum_preceding("value"),
        "high": max_preceding("value"),
        "all": sum_over_group("value"),
    }
    preceding, expected = defaultdict(list), []
    for key, step, value in skewed_rows:
        group_total = sum(v for k, _, v in skewed_rows if k == key and v is not None)
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding[key]),
                max(preceding[key], default=None),
                group_total,
            )
        )
        preceding[key] += [] if value is None else [value]
    result_df = skew_aware_window(
        skewed, ["key"], ["step"], measures, make_hot_keys(skewed, hot)
    )
    assert Counter(to_sorted_rows(result_df)) == Counter(expected)


def test_range_partitioned_window_handles_empty_input(skewed):
    assert (
        range_partitioned_window(
            skewed.limit(0), ["key"], ["step"], {"before": sum_preceding("value")}
        ).count()
        == 0
    )


@pytest.mark.parametrize("size", [400, 60_000])
def test_duplicate_rows_get_consecutive_row_numbers(spark, size):
    duplicates_df = spark.range(0, size, numPartitions=8).select(
        lit(1).alias("key"), lit("x").alias("same")
    )
    numbered_df = row_number_by_key(duplicates_df, ["key"], ["same"], "number", "size")
    assert to_sorted_rows(numbered_df.select("number", "size")) == [
        (i + 1, size) for i in range(size)
    ]


def test_salted_range_partition_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(lit(1).alias("key"))
    assert (
        largest_partition_share(salted_range_partition(duplicates_df, ["key"])) < 0.25
    )


def test_medians_are_exact(skewed, skewed_rows):
    groups = defaultdict(list)
    for key, _, value in [*skewed_rows, ("no values", 0, None)]:
        groups[key].append(value)
    df = skewed.union(
        skewed.sparkSession.createDataFrame([("no values", 0, None)], skewed.schema)
    )
    result_df = median_with_counts(
        df, ["key"], "value", "median", {"nulls": isnull("value")}
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: [
            len(values) - len(non_null),
            statistics.median(non_null) if non_null else None,
        ]
        for key, values in groups.items()
        for non_null in [[value for value in values if value is not None]]
    }


def test_top_n_per_group_returns_ranked_rows(skewed, skewed_rows):
    top_df = top_n_per_group(skewed, ["key"], [desc("step")], 3).select(
        "key", "step", "list_position"
    )
    steps = defaultdict(list)
    for key, step, _ in reversed(skewed_rows):
        steps[key].append(step)
    expected = {
        (key, step, i + 1) for key in steps for i, step in enumerate(steps[key][:3])
    }
    assert set(to_sorted_rows(top_df)) == expected


def test_latest_per_key_keeps_one_complete_row(spark):
    df = spark.createDataFrame(
        [
            (1, 1, "old"),
            (1, 2, "new"),
            (2, None, "undated"),
            (2, 1, "dated"),
            (3, None, "only"),
        ]
        + [
            (4, 1, "x"),
            (4, 1, "y"),
            (5, 1, "same"),
            (5, 1, "same"),
            (None, 1, "p"),
            (None, 3, "q"),
        ],
        "id long, time long, title string",
    )
    latest_df = latest_per_key(df, ["id"], ["time"], tie_breakers=["title"])
    assert latest_df.columns == df.columns
    assert [title for *_, title in to_sorted_rows(latest_df)] == [
        "q",
        "new",
        "dated",
        "only",
        "y",
        "same",
    ]


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 5000)
    return spark.range(0, 150_000, numPartitions=6).select("id", key.alias("key"))


def test_hot_keys_are_detected_and_salted(hot_rows):
    hot_keys = find_hot_keys(hot_rows, ["key"])
    salted_keys_df = (
        hot_rows.filter(hot_keys.contains(["key"])).select("key").distinct()
    )
    assert to_sorted_rows(salted_keys_df) == [(None,), (7,)]
    assert largest_partition_share(hot_rows.repartition(8, "key")) > 1 / 3
    assert (
        largest_partition_share(
            salt_rows(hot_rows, ["key"], hot_keys).repartition(8, "key", "_salt")
        )
        < 0.22
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert find_hot_keys(spark.range(150_000), ["id"]) == HotKeys()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, hot_rows, how):
    labels = [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")]
    lookup_df = spark.createDataFrame(labels, "key long, x string")
    salted_df = lookup_join(hot_rows, lookup_df, ["key"], how)
    expected_df = hot_rows.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert to_sorted_rows(salted_df) == to_sorted_rows(expected_df)


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        lookup_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        lookup_join(df, df.select(col("id").cast("int")), ["id"])


def test_explode_delimited_optionally_deduplicates(spark):
    df = spark.createDataFrame([(1, "a| a\t||b"), (2, None)], "id long, list string")
    assert to_sorted_rows(explode_delimited(df, "list", "|", "piece")) == [
        (1, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    assert explode_delimited(df, "list", "|", "piece", distinct=True).count() == 3


def test_lookup_replication_is_proportional_to_hot_key_frequency(spark, settings):
    settings({"spark.sql.shuffle.partitions": 2000})
    # Key -1 has a third of the rows. The other 1,200 keys each have about one partition's worth.
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") / 3 % 1200).cast("long")
    df = spark.range(0, 18_000_000, numPartitions=4).select(key.alias("key"))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    hot_keys = find_hot_keys(df, ["key"], min_rows=1000)
    lookup_df = salt_lookup(spark.range(-1, 1300).toDF("key"), ["key"], hot_keys)
    replicas = Counter(key for key, _ in lookup_df.collect())
    assert replicas[-1] == 8192
    assert {replicas[key] for key in range(1200)} <= {8, 16} and {
        replicas[key] for key in range(1200, 1300)
    } == {1}
