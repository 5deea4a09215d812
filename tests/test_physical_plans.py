"""Tests for the physical plan properties that determine how queries scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from askmill.analytics.posts import queries as posts
from askmill.analytics.tags import queries as tags
from askmill.analytics.tags import trends
from askmill.analytics.users import queries as users
from askmill.functions.time import year_start
from askmill.operators import graphs
from askmill.operators.joins import HotKeys
from askmill.plans import lookups, marts, staging
from askmill.plans.star import StarSchema
from askmill.plans.tables import STAGED
from askmill.quality import queries as quality
from askmill.scratch import cached, materialize
from askmill.sources.folder import read_raw_layer_rows
from askmill.sources.schemas import ANSWERS, QUESTIONS

REPORTS = [
    tags.tag_monthly_momentum,
    tags.rising_and_falling_tags,
    tags.tag_cooccurrence,
    tags.top_answerers_per_tag,
    users.contributor_funnel,
    users.posting_sessions,
    posts.asking_time_heatmap,
    posts.outscored_accepted_answers,
    posts.activity_rollup,
    quality.relationship_tests,
]


def get_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_final_plan(df) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_python_udfs_unscalable_joins_and_body_column(
    spark, awkward_dir, as_if_large, report
):
    plan = get_plan(report(spark, awkward_dir))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    assert "body" not in "".join(re.findall(r"ReadSchema: \S+", plan))


def test_deduplication_drops_old_rows_before_single_shuffle(spark, awkward_dir):
    plan = get_plan(
        staging.stage_questions(read_raw_layer_rows(spark, awkward_dir, QUESTIONS))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(creation_date.*LessThan\(creation_date",
        plan,
    )


def test_period_comparison_pushes_down_year_filter(spark, awkward_dir):
    questions_df = read_raw_layer_rows(spark, awkward_dir, QUESTIONS)
    tagged_df = questions_df.withColumnRenamed("tags", "tag_name")
    plan = get_plan(
        trends.find_rising_and_falling_tags(
            questions_df, tagged_df, range(2017, 2020), range(2020, 2023)
        )
    )
    assert all(
        "(creation_date,2017-01-01" in line
        for line in plan.splitlines()
        if "FileScan" in line
    )


def test_derived_columns_are_computed_before_shuffle(spark, awkward_dir):
    plan = get_plan(StarSchema(spark, awkward_dir).questions(size=length("body")))
    assert "body" not in plan.partition("Exchange")[0]


def test_report_reusing_questions_scans_them_once(spark, awkward_dir, as_if_large):
    plan = get_final_plan(users.contributor_funnel(spark, awkward_dir))
    assert len(re.findall(rf"FileScan .*{QUESTIONS}", plan)) == 1


def test_thread_lookup_skips_unrelated_files(spark, warehouse, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 40}
    )
    num_rows, table = 40_000, STAGED[ANSWERS]
    columns = {name: col("id") for name in ("parent_id", "owner_user_id", "score")}
    warehouse.write(
        table,
        spark.range(num_rows).withColumns(
            columns | {"creation_date": year_start(2020)}
        ),
    )
    # The most viewed questions have the lowest and highest IDs, so their ID range spans every file.
    questions_df = spark.range(num_rows).selectExpr(
        "id AS question_id", f"abs(2 * id - {num_rows}) AS view_count"
    )
    threads_df = lookups.most_viewed_threads(questions_df, warehouse.read(table))
    assert len(threads_df.collect()) == 100
    scan = threads_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.nodeName().startswith("Scan parquet")
    assert scan.metrics().apply("numOutputRows").value() < num_rows / 10


@pytest.mark.parametrize("hot", [HotKeys(), HotKeys({5: 3})])
def test_pagerank_iteration_does_not_shuffle_edges(spark, as_if_large, hot):
    edges_df = spark.range(2_000).selectExpr(
        "id % 90 AS source", "id % 77 AS target", "1 AS weight"
    )
    ranks_df = materialize(
        graphs._compute_node_weights(edges_df).withColumn("rank", lit(0.01))
    )
    with cached(
        graphs._partition_and_sort_edges(edges_df, hot)
    ) as partitioned_edges_df:
        partitioned_edges_df.count()
        plan = get_plan(
            graphs._propagate_ranks(
                ranks_df, partitioned_edges_df, hot, base=0.1, damping=0.85
            )
        )
    # One shuffle co-partitions the ranks with the edges; the other sums the contributions per target node.
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_hot_tag_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, as_if_large, settings
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    tag_name = when(col("id") % 2 == 0, "hot").otherwise(
        (col("id") % 500).cast("string")
    )
    questions_df = spark.range(0, 60_000, numPartitions=8).select(
        "id", tag_name.alias("tags")
    )
    dim_tags_df = spark.createDataFrame([("hot",), ("1",)], "tag_name string")
    max_id_df = (
        marts.explode_question_tags(questions_df, dim_tags_df)
        .groupBy("tag_name")
        .agg(F.max("id"))
    )
    assert "skew=true" in get_final_plan(max_id_df)
