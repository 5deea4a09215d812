"""Tests for range partitioning based only on key columns, and the clustering audit of its output files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    spark_partition_id,
    struct,
    timestamp_seconds,
    udf,
    when,
)

from askmill.operators.key_ranges import partition_by_key_ranges
from askmill.plans import refresh
from askmill.plans.tables import STAGED
from askmill.quality.clustering import audit_clustering
from askmill.sources.folder import read_raw_layer_rows
from askmill.sources.layout import Table
from askmill.sources.schemas import POST_SOURCES
from tests.comparison import to_sorted_rows

NUM_ROWS = 30_000


def get_partition_stats(df, keys) -> list[tuple]:
    """Return each partition's row count, min key and max key, ordered by partition ID."""
    key = struct(*keys)
    stats_df = df.groupBy(spark_partition_id().alias("part")).agg(
        count("*"), F.min(key), F.max(key)
    )
    return [
        (size, *([(value is not None, value) for value in bound] for bound in bounds))
        for _, size, *bounds in stats_df.orderBy("part").collect()
    ]


@pytest.mark.parametrize("ranges", [2, 5, 8])
def test_partitions_are_balanced_and_ordered_by_key(spark, settings, ranges):
    settings({"spark.sql.shuffle.partitions": ranges})
    name_col = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, concat(lit("é"), md5(F.bin("id")))
    )
    df = spark.range(NUM_ROWS).select(
        name_col.alias("name"), timestamp_seconds("id").alias("time")
    )
    stats = get_partition_stats(
        partition_by_key_ranges(df, ["name", "time"]), ["name", "time"]
    )
    assert len(stats) == min(ranges, spark.sparkContext.defaultParallelism)
    assert sum(size for size, *_ in stats) == NUM_ROWS and max(
        size for size, *_ in stats
    ) < 1.4 * NUM_ROWS / len(stats)
    all_bounds = [bound for _, *bounds in stats for bound in bounds]
    assert all_bounds == sorted(all_bounds)


def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(NUM_ROWS, numPartitions=32).select(lit(7).alias("key"))
    assert (
        max(
            size
            for size, *_ in get_partition_stats(
                partition_by_key_ranges(skewed_df, ["key"]), ["key"]
            )
        )
        <= 0.6 * NUM_ROWS
    )


@pytest.mark.parametrize("size", [0, 3, NUM_ROWS])
def test_unrepresentative_key_sample_loses_no_rows(spark, size):
    df = spark.range(1000).toDF("key")
    unrepresentative_keys_df = spark.range(500, 500 + size).toDF("key")
    assert to_sorted_rows(
        partition_by_key_ranges(df, ["key"], unrepresentative_keys_df)
    ) == to_sorted_rows(df)


@pytest.mark.parametrize("name", POST_SOURCES)
def test_clustered_write_reads_each_body_once(spark, warehouse, sample_dir, name):
    raw_df = read_raw_layer_rows(spark, sample_dir, name)
    read_count = spark.sparkContext.accumulator(0)

    def count_read(body):
        read_count.add(1)
        return body

    refresh.write_staged(
        warehouse, name, raw_df.withColumn("body", udf(count_read)("body"))
    )
    assert read_count.value == raw_df.count()
    audit_summary_df = audit_clustering(warehouse, STAGED[name]).agg(
        F.sum("overlapping_files"), F.max("file_count")
    )
    assert audit_summary_df.first()[0] == 0 and audit_summary_df.first()[1] <= 2


def test_audit_detects_files_with_overlapping_key_ranges(spark, warehouse):
    df = spark.range(0, 9, numPartitions=3).select((col("id") % 6).alias("key"))
    warehouse.write(Table("marts", "keys"), df)
    assert to_sorted_rows(
        audit_clustering(warehouse, Table("marts", "keys", cluster_by=("key",)))
    ) == [(9, 3, 3, 1)]
