"""Test that reports using salting and range partitioning return the same result when recomputed."""

import pytest

from askmill.analytics.posts.queries import answer_order_effect, answerer_track_record
from askmill.analytics.tags.queries import tag_answer_health
from askmill.analytics.users.queries import contributor_funnel
from askmill.crosscheck import get_crosscheck_sql
from askmill.operators.joins import find_hot_keys
from tests.comparison import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached data, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "report",
    [answer_order_effect, answerer_track_record, contributor_funnel, tag_answer_health],
)
def test_reports_with_hot_keys_match_sql_before_and_after_executor_loss(
    spark, awkward_dir, as_if_large, monkeypatch, report
):
    # Sample every row and remove the row count threshold so the most active question and user become hot keys.
    monkeypatch.setattr("askmill.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr(find_hot_keys, "__defaults__", (0,))
    result_df = report(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, get_crosscheck_sql(report))
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward_dir, get_crosscheck_sql(report))
