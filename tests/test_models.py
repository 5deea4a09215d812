import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from askmill.plans import marts, refresh, staging
from askmill.plans.tables import BRIDGE, DIM_TAGS, STAGED
from askmill.sources.schemas import ANSWERS, QUESTIONS, SCHEMAS, TAGS
from tests.comparison import to_sorted_rows
from tests.rows import answer, at, make_dataframe, question, tag


def test_deduplication_follows_version_column_precedence(spark):
    low = {
        "last_edit_date": at("2020-01-01"),
        "score": 1,
        "view_count": 1,
        "title": "a",
    }
    high = {
        "last_edit_date": at("2021-01-01"),
        "score": 2,
        "view_count": 2,
        "title": "b",
    }
    rows = [question(0, active="2020-02-02", body="wins", **low), question(0, **high)]
    for question_id, deciding_col in enumerate(high, start=1):
        lower_priority_cols = list(high)[question_id:]
        rows.append(
            question(
                question_id, body="wins", **(low | {deciding_col: high[deciding_col]})
            )
        )
        rows.append(
            question(
                question_id,
                **(low | {name: high[name] for name in lower_priority_cols}),
            )
        )
    staged_df = staging.stage_questions(make_dataframe(spark, QUESTIONS, rows))
    assert to_sorted_rows(staged_df.select("id", "body")) == [
        (question_id, "wins") for question_id in range(5)
    ]


def test_staging_breaks_ties_independently_of_row_order(spark):
    rows = [
        question(1, tags=tags, body=body)
        for tags in ("a", "b", None)
        for body in ("x", "y")
    ]
    forward_df, reversed_df = (
        staging.stage_questions(make_dataframe(spark, QUESTIONS, order))
        for order in (rows, rows[::-1])
    )
    assert to_sorted_rows(forward_df) == to_sorted_rows(reversed_df)


def test_staging_is_idempotent(spark, awkward_dir):
    staged_df = staging.stage_questions(
        spark.read.parquet(f"{awkward_dir}/{QUESTIONS}.parquet")
    )
    assert to_sorted_rows(staging.stage_questions(staged_df)) == to_sorted_rows(
        staged_df
    )


def test_answers_are_never_deduplicated(spark):
    raw_df = make_dataframe(
        spark, ANSWERS, [answer(1), answer(1), answer(1, active="2021-01-01")]
    )
    assert marts.fact_answers(staging.stage_answers(raw_df)).count() == 3


@pytest.mark.parametrize("name", SCHEMAS)
def test_staging_drops_extra_columns_and_fails_on_missing_ones(spark, name):
    raw_df = make_dataframe(spark, name, [])
    model = staging.STAGING_MODELS[name]
    assert (
        model(raw_df.select(lit(1).alias("extra"), *reversed(raw_df.columns))).schema
        == SCHEMAS[name]
    )
    with pytest.raises(AnalysisException):
        model(raw_df.drop(raw_df.columns[2]))


def test_flags_are_never_null(spark):
    rows = [question(1), question(2, accepted_answer_id=0)]
    fact_df = marts.fact_questions(make_dataframe(spark, QUESTIONS, rows))
    assert to_sorted_rows(fact_df.select("has_accepted_answer", "days_active")) == [
        (False, None),
        (True, None),
    ]


TAG_LISTS = {
    "python|c++": [1, 2],
    " c# |\t.net\n\N{NO-BREAK SPACE}": [3, 4],
    "python|python": [1, 1],
    "Python": [],
    "python|nosuch": [1],
    "python||c#|": [1, 3],
    "": [],
    None: [],
    "<python><c++>": [],
    "twice": [8, 9],
    " padded": [],
}


@pytest.fixture
def listed(spark):
    tag_names = {
        1: "python",
        2: "c++",
        3: "c#",
        4: ".net",
        5: None,
        6: " padded",
        8: "twice",
        9: "twice",
    }
    questions = [
        question(question_id, tags=tags) for question_id, tags in enumerate(TAG_LISTS)
    ]
    tags_df = make_dataframe(
        spark, TAGS, [tag(*id_and_name) for id_and_name in tag_names.items()]
    )
    return make_dataframe(spark, QUESTIONS, questions), marts.dim_tags(tags_df)


@pytest.fixture
def bridge(spark, warehouse, listed):
    """Return the warehouse's bridge view, resolved through the SQL catalog."""
    warehouse.write_all(dict(zip((STAGED[QUESTIONS], DIM_TAGS), listed)))
    refresh.expose_bridge(warehouse)
    return spark.table(warehouse.sql_name(BRIDGE))


def test_bridge_joins_each_tag_name_to_all_matching_tags(bridge):
    expected = [
        (question_id, tag_id)
        for question_id, tag_ids in enumerate(TAG_LISTS.values())
        for tag_id in tag_ids
    ]
    assert to_sorted_rows(bridge.select("question_id", "tag_id")) == expected


def test_exploded_question_tags_match_distinct_bridge_rows(listed, bridge):
    expected_df = bridge.select("question_id", "tag_name").distinct()
    assert to_sorted_rows(
        marts.explode_question_tags(*listed).select("id", "tag_name")
    ) == to_sorted_rows(expected_df)
