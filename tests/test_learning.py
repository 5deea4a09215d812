"""Tests for the ML models: accuracy on held-out years, data leakage, and edge-case or missing input."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from askmill.learning import classifiers, forecast, queries, suggestions, topics
from askmill.learning.text import question_words
from askmill.plans.star import StarSchema
from askmill.sources.schemas import QUESTIONS
from tests.comparison import exact, to_sorted_rows
from tests.rows import answer, at, make_dataframe, question, tag, user, write_sources


def group_by_key(pairs) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def area_under_curve(rows) -> float:
    _, labels, probabilities = (pd.Series(column) for column in zip(*rows))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_acceptance_model_beats_random_baseline(spark, large_sample_dir):
    predictions = to_sorted_rows(
        queries.predict_accepted_answer(spark, large_sample_dir)
    )
    sql = "SELECT id, accepted_answer_id IS NOT NULL FROM questions WHERE year(creation_date) >= 2020"
    assert [row[:2] for row in predictions] == exact(large_sample_dir, sql)
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert area_under_curve(predictions) > 0.65


def test_acceptance_model_has_no_label_leakage(spark, awkward_dir):
    questions_df = StarSchema(spark, awkward_dir).questions(
        "creation_date", "accepted_answer_id", **classifiers.writing_feature_columns()
    )
    masked_df = questions_df.withColumn(
        "accepted_answer_id",
        when(col("creation_date") < at("2020-01-01"), col("accepted_answer_id")),
    )
    prediction_dfs = [
        classifiers.predict_acceptance(df, 2020) for df in (questions_df, masked_df)
    ]
    probabilities = [[row[2] for row in to_sorted_rows(df)] for df in prediction_dfs]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_retention_model_beats_random_baseline(spark, large_sample_dir):
    predictions = to_sorted_rows(queries.predict_user_return(spark, large_sample_dir))
    sql = """SELECT owner_user_id, bool_or(year(creation_date) = 2022) FROM posts
        WHERE owner_user_id IS NOT NULL GROUP BY ALL HAVING bool_or(year(creation_date) = 2021)"""
    assert [row[:2] for row in predictions] == exact(large_sample_dir, sql)
    assert area_under_curve(predictions) > 0.72


def test_retention_model_ignores_future_posts(spark, sample_dir):
    posts_df = StarSchema(spark, sample_dir).posts("owner_user_id", "creation_date")
    past_posts_df = posts_df.where(col("creation_date") < at("2022-01-01"))
    prediction_dfs = [
        classifiers.predict_user_retention(df, 2021) for df in (posts_df, past_posts_df)
    ]
    probabilities = [[row[2] for row in to_sorted_rows(df)] for df in prediction_dfs]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_tag_suggestions_have_high_top_3_hit_rate(spark, sample_dir):
    predictions = to_sorted_rows(queries.suggest_question_tags(spark, sample_dir))
    question_ids = exact(
        sample_dir, "SELECT id FROM questions WHERE year(creation_date) = 2022"
    )
    assert [row[:2] for row in predictions] == [
        (question_id, rank) for (question_id,) in question_ids for rank in (1, 2, 3)
    ]
    suggested_tags = group_by_key(
        (question_id, name) for question_id, _, name in predictions
    )
    assert all(len(names) == 3 for names in suggested_tags.values())
    actual_tags = group_by_key(
        exact(
            sample_dir,
            "SELECT id, tag_name FROM tagged WHERE year(creation_date) = 2022",
        )
    )
    assert (
        np.mean(
            [
                bool(names & suggested_tags[question_id])
                for question_id, names in actual_tags.items()
            ]
        )
        > 0.85
    )


def test_tag_suggestions_use_full_text_and_only_training_tags(spark, tmp_path):
    train_rows = [question(n, title="the goroutine", tags="go") for n in range(3)]
    train_rows += [
        question(n, title="the query", tags="sql|unknown") for n in range(3, 8)
    ]
    body_ending_in_keyword = "<p>" + "filler " * 5000 + "Goroutine</p>"
    test_rows = [
        question(10, "2022-01-01", body=body_ending_in_keyword, tags="rust"),
        question(11, "2022-06-01"),
    ]
    source_dir = write_sources(
        tmp_path,
        train_rows + test_rows,
        tags=[tag(1, "go"), tag(2, "sql"), tag(3, "rust")],
    )
    assert to_sorted_rows(queries.suggest_question_tags(spark, source_dir)) == [
        (10, 1, "go"),
        (10, 2, "sql"),
        (11, 1, "sql"),
        (11, 2, "go"),
    ]


def answered_tags(source_dir, year_condition):
    sql = f"""SELECT DISTINCT a.owner_user_id, tag_name FROM tagged q JOIN answers a ON a.parent_id = q.id
        WHERE a.owner_user_id IS NOT NULL AND year(a.creation_date) {year_condition}"""
    return group_by_key(exact(source_dir, sql))


def assert_new_and_complete(recommendations, past_tags):
    candidate_tags = set().union(*past_tags.values())
    assert [row[:2] for row in recommendations] == [
        (user_id, index + 1)
        for user_id in sorted(past_tags)
        for index in range(min(5, len(candidate_tags - past_tags[user_id])))
    ]
    assert len({(user_id, name) for user_id, _, name in recommendations}) == len(
        recommendations
    )
    assert all(
        name in candidate_tags - past_tags[user_id]
        for user_id, _, name in recommendations
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    recommendations = to_sorted_rows(
        queries.recommend_tags_to_answerers(spark, large_sample_dir)
    )
    past_tags = answered_tags(large_sample_dir, "< 2020")
    future_tags = answered_tags(large_sample_dir, ">= 2020")
    assert_new_and_complete(recommendations, past_tags)
    answerer_counts = Counter(name for names in past_tags.values() for name in names)
    popular_tags = [name for name, _ in answerer_counts.most_common()]
    recommended_tags = group_by_key(
        (user_id, name) for user_id, _, name in recommendations
    )
    hits = sum(
        bool(recommended_tags[user_id] & future_tags[user_id]) for user_id in past_tags
    )
    baseline_hits = sum(
        bool(
            set([name for name in popular_tags if name not in seen_tags][:5])
            & future_tags[user_id]
        )
        for user_id, seen_tags in past_tags.items()
    )
    assert hits > 1.8 * baseline_hits


def test_recommendations_handle_few_candidates_and_ignore_future_answers(
    spark, awkward_dir
):
    recommendations = to_sorted_rows(
        queries.recommend_tags_to_answerers(spark, awkward_dir)
    )
    assert_new_and_complete(recommendations, answered_tags(awkward_dir, "< 2020"))
    star = StarSchema(spark, awkward_dir)
    past_answers_df = star.answers.where(col("creation_date") < at("2020-01-01"))
    questions_df = star.questions("creation_date", "tags")
    assert (
        to_sorted_rows(
            suggestions.recommend_tags(questions_df, past_answers_df, star.tags, 2020)
        )
        == recommendations
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    actual = (
        queries.segment_users(spark, sample_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    sql = """SELECT u.id, count(*) FILTER (post_type = 'question'), count(*) FILTER (post_type = 'answer'),
        greatest(reputation, 0) FROM users u LEFT JOIN posts ON owner_user_id = u.id GROUP BY ALL"""
    expected = pd.DataFrame(exact(sample_dir, sql)).set_index(0)
    assert (
        actual[["question_count", "answer_count"]].values.tolist()
        == expected[[1, 2]].values.tolist()
    )
    features = np.log1p(expected)
    inertia = (
        (features - features.groupby(actual.segment).transform("mean")) ** 2
    ).values.sum()
    assert inertia < 0.28 * ((features - features.mean()) ** 2).values.sum()
    assert features.sum(axis=1).groupby(actual.segment).mean().is_monotonic_increasing
    assert set(actual.segment) == set(range(5))


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    users = [
        user(1),
        user(2, reputation=-4),
        user(3, reputation=0),
        user(4, reputation=900),
    ]
    answers = [answer(1, owner_user_id=4), answer(2, owner_user_id=77)]
    segments_df = queries.segment_users(
        spark, write_sources(tmp_path, users=users, answers=answers)
    )
    assert to_sorted_rows(segments_df) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 0, 1, 1),
    ]


def squared_errors(forecasts, counts):
    actual = np.array([row[2] for row in forecasts])
    seasonal_naive = np.array(
        [
            counts.get((name, month.replace(year=2021)), 0)
            for name, month, *_ in forecasts
        ]
    )
    return [
        ((actual - predicted) ** 2).sum()
        for predicted in (np.array([row[3] for row in forecasts]), seasonal_naive, 0)
    ]


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, large_sample_dir):
    forecasts = to_sorted_rows(queries.forecast_tag_volume(spark, large_sample_dir))
    sql = "SELECT tag_name, date_trunc('month', creation_date)::DATE, count(*) FROM tagged GROUP BY ALL"
    counts = {
        (name, month): count for name, month, count in exact(large_sample_dir, sql)
    }
    assert len(forecasts) == 12 * len(
        {name for name, month in counts if month.year < 2022}
    )
    assert all(
        actual == counts.get((name, month), 0) and predicted >= 0
        for name, month, actual, predicted in forecasts
    )
    model_error, naive_error, zero_error = squared_errors(forecasts, counts)
    assert model_error < 0.7 * min(naive_error, zero_error)


def test_forecast_captures_trend_and_seasonality_for_high_volume_tags(spark):
    months = pd.date_range("2017-01-01", "2022-12-01", freq="MS")
    counts = {
        (name, month.date()): round(
            3000 * growth ** (month_index / 12) * (0.8 if month.month == 12 else 1)
        )
        for name, growth in {"rising": 1.25, "falling": 0.8}.items()
        for month_index, month in enumerate(months)
    }
    rows = [(name, at(str(month)), count) for (name, month), count in counts.items()]
    volumes_df = spark.createDataFrame(
        rows, "tag_name string, creation_date timestamp, count long"
    )
    tagged_df = volumes_df.select("*", explode(sequence(lit(1), "count")))
    model_error, naive_error, _ = squared_errors(
        to_sorted_rows(forecast.forecast_volume(tagged_df, 2022)), counts
    )
    assert model_error < 0.3 * naive_error


def test_topic_model_separates_synthetic_topics(spark):
    vocabularies = [
        [f"theme{topic}word{word}" for word in range(6)] for topic in range(12)
    ]
    rows = [
        question(
            question_id,
            title="how do I",
            body=f"<p>{' '.join(vocab[:skip] + vocab[skip + 1:])}</p>",
        )
        for question_id, (vocab, skip) in enumerate(
            (vocab, skip) for vocab in vocabularies for skip in range(6)
        )
    ]
    questions_df = make_dataframe(spark, QUESTIONS, rows + [question(-1)]).select(
        "id", question_words().alias("words")
    )
    (_, *empty_text_assignment), *assignments = to_sorted_rows(
        topics.assign_topics(questions_df, topics=12)
    )
    assert empty_text_assignment == [topics.NO_TOPIC, ""]
    assert all(
        len(topic_ids) == 1
        for topic_ids in group_by_key(
            (question_id // 6, topic) for question_id, topic, _ in assignments
        ).values()
    )
    assert len({topic for _, topic, _ in assignments}) >= 10
    assert not any({"how", "p"} & set(words.split()) for *_, words in assignments)


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(spark):
    # Each of the 24,000 common words appears in 30 questions. The rare topic's words appear in only 24.
    rng = random.Random(0)
    rare_words = [f"rare{word}" for word in range(10)]
    rows = [
        (
            question_id,
            [
                f"t{question_id % 4}w{(question_id // 4 + 7 * step) % 6000}"
                for step in range(30)
            ],
        )
        for question_id in range(24_000)
    ]
    rows = [
        (
            question_id,
            [*words, *(f"theme{question_id % 4}of{word}" for word in range(20))],
        )
        for question_id, words in rows
    ]
    rows += [(-1 - index, rng.sample(rare_words, 8)) for index in range(24)]
    assignments = to_sorted_rows(
        topics.assign_topics(
            spark.createDataFrame(rows, "id long, words array<string>"), topics=20
        )
    )
    rare_topic_ids = {topic for question_id, topic, _ in assignments if question_id < 0}
    assert len(rare_topic_ids) == 1 and topics.NO_TOPIC not in rare_topic_ids


def test_topics_agree_with_tags_better_than_chance(spark, sample_dir):
    star = StarSchema(spark, sample_dir)
    assignments_df = topics.assign_topics(
        star.questions("tags", words=question_words())
    )
    topic_tag_pairs = [
        (topic, tags.split("|")[0])
        for _, tags, topic, _ in to_sorted_rows(assignments_df)
        if tags
    ]

    def compute_pairwise_precision(groups):
        counts = [Counter(tags) for tags in groups]
        return sum(n * (n - 1) for tags in counts for n in tags.values()) / sum(
            t.total() * (t.total() - 1) for t in counts
        )

    tags_by_topic = [
        [tag for topic, tag in topic_tag_pairs if topic == topic_id]
        for topic_id in {topic for topic, _ in topic_tag_pairs}
    ]
    assert compute_pairwise_precision(tags_by_topic) > 2 * compute_pairwise_precision(
        [[tag for _, tag in topic_tag_pairs]]
    )


def test_similar_centroids_are_merged_transitively():
    angles = np.radians([0, 120, 60, 30])
    assert topics.merge_similar_centroids(
        np.column_stack([np.cos(angles), np.sin(angles)])
    ) == [0, 1, 0, 0]


def test_topic_shares_cover_every_question(spark, sample_dir):
    topics_df = queries.discover_question_topics(spark, sample_dir)
    yearly_totals = to_sorted_rows(
        topics_df.groupBy("creation_year").agg(F.sum("question_count"), F.sum("share"))
    )
    sql = "SELECT year(creation_date), count(*) FROM questions GROUP BY 1"
    assert [row[:2] for row in yearly_totals] == exact(sample_dir, sql)
    assert [row[2] for row in yearly_totals] == pytest.approx([1] * len(yearly_totals))


@pytest.mark.parametrize(
    "model",
    [
        queries.predict_accepted_answer,
        queries.predict_user_return,
        queries.suggest_question_tags,
        queries.recommend_tags_to_answerers,
        queries.segment_users,
        queries.forecast_tag_volume,
        queries.discover_question_topics,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_acceptance_probability_defaults_to_half_without_training_data(spark, tmp_path):
    source_dir = write_sources(tmp_path, [question(1, "2021-01-01")])
    assert to_sorted_rows(queries.predict_accepted_answer(spark, source_dir)) == [
        (1, False, 0.5)
    ]
