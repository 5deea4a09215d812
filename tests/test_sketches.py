"""Compare sketch estimates with exact results, on inputs where sketches are exact and where they approximate."""

import bisect
import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, sqrt, when

from askmill.sketches import audiences, distributions, queries
from tests.comparison import exact, to_sorted_rows
from tests.rows import at

parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


@parametrize_datasets
def test_contributors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT tag_name, period, count(*), count(DISTINCT owner_user_id) FROM (
            SELECT tag_name, owner_user_id, unnest([year(creation_date)::VARCHAR, 'all']) AS period FROM (
                SELECT tag_name, owner_user_id, creation_date FROM tagged
                UNION ALL
                SELECT tag_name, a.owner_user_id, a.creation_date
                FROM tagged q JOIN answers a ON a.parent_id = q.id))
        WHERE owner_user_id IS NOT NULL GROUP BY ALL"""
    actual = to_sorted_rows(queries.approx_tag_contributors(spark, data_dir))
    expected = exact(data_dir, sql)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03, abs=1
    )


def test_contributors_are_not_double_counted_across_years(spark):
    posts_df = spark.range(300_000).select(
        col("id").alias("question_id"),
        lit("go").alias("tags"),
        (col("id") % 200_000).alias("owner_user_id"),
        when(col("id") < 150_000, at("2019-06-01"))
        .otherwise(at("2020-06-01"))
        .alias("creation_date"),
    )
    tags_df = spark.createDataFrame([("go",)], "tag_name string")
    sketches_df = audiences.build_contributor_sketches(
        posts_df, posts_df.drop("tags").limit(0), tags_df
    )
    actual = {
        row.period: row.contributors
        for row in audiences.estimate_contributors(sketches_df).collect()
    }
    assert actual == pytest.approx(
        {"2019": 150_000, "2020": 150_000, "all": 200_000}, rel=0.03
    )


@parametrize_datasets
def test_audience_overlap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    askers_by_tag = defaultdict(list)
    for tag_name, owner_id in exact(
        data_dir, "SELECT tag_name, owner_user_id FROM tagged"
    ):
        askers_by_tag[tag_name].append(owner_id)
    top_tags = sorted(
        askers_by_tag, key=lambda tag_name: (-len(askers_by_tag[tag_name]), tag_name)
    )[:50]
    user_sets = {
        tag_name: set(askers_by_tag[tag_name]) - {None} for tag_name in sorted(top_tags)
    }
    tag_pairs = itertools.combinations(user_sets, 2)
    expected = [
        (a, b, len(user_sets[a] & user_sets[b]), len(user_sets[a] | user_sets[b]))
        for a, b in tag_pairs
    ]
    assert (
        to_sorted_rows(queries.approx_tag_audience_overlap(spark, data_dir)) == expected
    )


def test_overlap_of_large_and_empty_audiences(spark):
    id_ranges = {"a": (0, 200_000), "b": (150_000, 400_000)}
    a_df, b_df = (
        spark.range(*id_range).select(lit(tag_name), "id")
        for tag_name, id_range in id_ranges.items()
    )
    null_owner_df = spark.range(1).select(lit("c"), lit(None))
    actual = to_sorted_rows(
        audiences.estimate_audience_overlap(
            a_df.union(b_df).union(null_owner_df).toDF("tag_name", "owner_user_id")
        )
    )
    assert [row[:2] for row in actual] == [("a", "b"), ("a", "c"), ("b", "c")]
    for row, (intersection_size, union_size) in zip(
        actual, [(50_000, 400_000), (0, 200_000), (0, 250_000)]
    ):
        assert row[2:] == pytest.approx(
            (intersection_size, union_size), abs=0.03 * union_size
        )


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir"])
def test_answer_time_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT year(q.creation_date), date_sub('second', q.creation_date, a.creation_date)
        FROM answers a JOIN questions q ON q.id = a.parent_id"""
    answer_times = defaultdict(list)
    for year, seconds in exact(data_dir, sql):
        answer_times[year].append(seconds)
    actual = to_sorted_rows(queries.approx_answer_time_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (year, len(values)) for year, values in answer_times.items()
    ]
    for year, num_answers, *estimates in actual:
        for quantile, estimate in zip(distributions.QUANTILES.values(), estimates):
            min_rank = bisect.bisect_left(answer_times[year], estimate) + 1
            max_rank = bisect.bisect_right(answer_times[year], estimate)
            tolerance = 0.002 * num_answers + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * num_answers
                <= max_rank + tolerance
            )


def assert_frequent_terms(actual, counts_by_year):
    estimates = {(year, term): (count, total) for year, term, count, total in actual}
    assert len(estimates) == len(actual)
    for year, counts in counts_by_year.items():
        total = sum(counts.values())
        assert all(
            (year, term) in estimates
            for term, count in counts.items()
            if count >= 0.002 * total
        )
    for (year, term), (count, total) in estimates.items():
        assert total == sum(counts_by_year[year].values())
        assert counts_by_year[year][term] >= 0.001 * total
        assert abs(count - counts_by_year[year][term]) <= 0.0005 * total


@parametrize_datasets
def test_frequent_title_terms(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_by_year = defaultdict(Counter)
    for year, title in exact(
        data_dir, "SELECT year(creation_date), coalesce(title, '') FROM questions"
    ):
        counts_by_year[year].update(
            word.lower() for word in re.findall(r"[^\W_]+", title)
        )
    assert_frequent_terms(
        to_sorted_rows(queries.approx_frequent_title_terms(spark, data_dir)),
        counts_by_year,
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 120_000
    title_col = format_string("rare%d w%d", "id", floor(sqrt(col("id") % 40_000) * 0.8))
    creation_date_col = lit(at("2020-06-01")).alias("creation_date")
    titles_df = spark.range(0, num_rows, numPartitions=5).select(
        title_col.alias("title"), creation_date_col
    )
    counts = Counter(
        word for (text,) in titles_df.select("title").collect() for word in text.split()
    )
    assert_frequent_terms(
        to_sorted_rows(distributions.frequent_title_terms(titles_df)), {2020: counts}
    )
