from datetime import date

from askmill.quality import freshness, keys, profile
from askmill.quality.quarantine import CLEAN, QUARANTINE, quarantine_posts
from askmill.quality.queries import relationship_tests
from askmill.sources.folder import read_sources
from askmill.sources.schemas import POST_SOURCES
from tests.comparison import to_sorted_rows
from tests.rows import answer, plain, question, sources


def test_union_of_clean_and_quarantined_rows_equals_source(
    spark, warehouse, awkward_dir
):
    posts = read_sources(spark, awkward_dir, POST_SOURCES)
    quarantine_posts(posts, warehouse)
    quarantine_posts(posts, warehouse)
    for name, source_df in posts.items():
        clean_df = warehouse.read(CLEAN[name])
        quarantined_df = warehouse.read(QUARANTINE[name])
        assert clean_df.count() and quarantined_df.count()
        assert to_sorted_rows(
            clean_df.union(quarantined_df.drop("reasons"))
        ) == to_sorted_rows(source_df)


def test_future_timestamp_does_not_make_source_fresh(spark):
    questions = [question(1, active="2024-02-29 00:00:01"), question(2)]
    answers = [answer(1, active="2024-02-29"), answer(2, active="2024-04-01")]
    report_df = freshness.check_freshness(
        sources(spark, questions, answers), date(2024, 4, 1)
    )
    assert to_sorted_rows(report_df.drop("column_name")) == [
        ("posts_answers", plain("2024-02-29"), 32, 1, False),
        ("posts_questions", plain("2024-02-29 00:00:01"), 31, 0, True),
        ("users", None, None, 0, False),
    ]


def test_primary_key_check_matches_exactly_and_passes_on_empty_table(spark):
    names_df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("A",), ("a ",), (None,), (None,)], "name string"
    )
    assert to_sorted_rows(keys.check_primary_key(names_df, "name")) == [
        (7, 2, 1, 2, False)
    ]
    assert to_sorted_rows(keys.check_primary_key(names_df.limit(0), "name")) == [
        (0, 0, 0, 0, True)
    ]


def test_duplicate_parent_keys_do_not_inflate_foreign_key_counts(spark):
    child_df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "link long")
    parent_df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    foreign_key = keys.ForeignKey(
        keys.KeyColumn("links", "link"), keys.KeyColumn("targets", "id")
    )
    assert to_sorted_rows(
        keys.check_foreign_keys(
            {"links": child_df, "targets": parent_df}, {"to": foreign_key}
        )
    ) == [("to", 4, 2, 1, False)]


def test_foreign_key_must_match_within_scope_and_passes_when_all_null(spark):
    posts_df = spark.createDataFrame(
        [(1, 10, 10, None), (2, 20, 10, None), (3, 30, 10, None), (None, 40, 40, None)],
        "thread long, id long, reply_to long, moved_to long",
    )
    foreign_keys = {
        "reply": keys.ForeignKey(
            keys.KeyColumn("posts", "reply_to", "thread"),
            keys.KeyColumn("posts", "id", "thread"),
        ),
        "move": keys.ForeignKey(
            keys.KeyColumn("posts", "moved_to"), keys.KeyColumn("posts", "id")
        ),
    }
    actual = sorted(
        map(tuple, keys.check_foreign_keys({"posts": posts_df}, foreign_keys).collect())
    )
    assert actual == [("move", 0, 0, 0, True), ("reply", 4, 3, 2, False)]


def test_relationship_tests_scan_each_table_once(spark, sample_dir):
    plan = (
        relationship_tests(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan parquet") == 3 and "Join" not in plan


def test_profile_counts_long_strings_with_common_prefix_as_distinct(spark):
    texts = [("x" * 5000 + suffix,) for suffix in "aab"] + [
        ("é",),
        ("e\N{COMBINING ACUTE ACCENT}",),
        (None,),
    ]
    [stats] = profile.profile_columns(
        spark.createDataFrame(texts, "body string")
    ).collect()
    assert (
        stats.null_count,
        stats.distinct_count,
        stats.min_value,
        stats.max_value,
    ) == (1, 4, 1, 5001)
