"""Tests for the toxicity and quality classifiers. The insults and spam here are synthetic test data."""

import math
import random
import string
from collections import defaultdict
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, concat, lit, when

from askmill.llm import queries, toxic_features, toxicity
from askmill.llm.quality import (
    fit_quality_model,
    score_quality,
    parse_host_and_path,
    with_site_priors,
)
from askmill.llm.toxic_features import FEATURE_NAMES, extract_text_features
from askmill.llm.toxicity import fit_toxicity, assign_stratified_folds, remove_toxic
from askmill.llm.training import is_held_out, sample_training_examples
from tests.llm.corpus import (
    bag,
    documents,
    generate_long_text,
    edge_case_rows,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "quality", 1 - col("toxic")
    )


def held_out_positive_rates(
    spark, result_df, source_dir: str, label_col: str, prediction
) -> tuple[float, float]:
    """Return the true positive rate and false positive rate on held-out documents."""
    held_out_df = result_df.filter("held_out").join(
        spark.read.parquet(f"{source_dir}/labels.parquet"), "doc_id"
    )
    rates = dict(
        held_out_df.groupBy(label_col).agg(avg(prediction.cast("int"))).collect()
    )
    return rates[1], rates[0]


def test_training_examples_are_bounded_distinct_and_exclude_held_out_rows(spark):
    docs_df = documents(
        spark,
        [(doc_id, str(doc_id)) for doc_id in range(200)]
        + [(300, "7"), (301, "unlabelled")],
    )
    labels_df = labels(
        spark,
        [(doc_id, doc_id % 2) for doc_id in (*range(200), 300)]
        + [(301, None), (None, 1)],
    )
    eligible_texts = {
        row.text
        for row in docs_df.filter(~is_held_out() & (col("doc_id") < 301)).collect()
    }
    assert sorted(
        row.text
        for row in sample_training_examples(docs_df, labels_df, "toxic", 1000).collect()
    ) == sorted(eligible_texts)
    assert 48 < sample_training_examples(docs_df, labels_df, "toxic", 50).count() <= 50


def test_features_detect_obfuscation_and_do_not_cross_document_boundaries():
    texts = pa.array(["YOU are an 1d10t!!", "thank you", "idiot", "blorbs", ""])
    rows = [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_text_features(texts, {"blorb*": 3.0})
    ]
    assert [row["insults"] for row in rows] == [1, 0, 1, 0, 0]
    assert [row["abuse_near_second_person"] for row in rows] == [1, 0, 0, 0, 0]
    assert (
        rows[0]["obfuscation_rate"],
        rows[0]["shouted_word_share"],
        rows[0]["exclamation_density"],
    ) == (0.25, 0.25, 0.5)
    assert rows[3]["stem_max"] == 3 and not any(rows[4].values())


def reference_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Compute the features in ``FEATURE_NAMES`` word by word, assuming "1d10t" is the only obfuscated word."""
    words = text.split()
    normalized_words = [
        word.lower().strip(".,!").replace("1d10t", "idiot") for word in words
    ]
    num_words = max(len(words), 1)
    num_chars = max(len("".join(words)), 1)
    is_insult = [word in toxic_features.INSULTS for word in normalized_words]
    is_second_person = [
        word in toxic_features.SECOND_PERSON_WORDS for word in normalized_words
    ]
    word_weights = [lexicon.get(word, 0) for word in normalized_words]
    stem_weights = [
        max(lexicon.get(f"{word[:stem_length]}*", 0) for stem_length in (5, 7))
        for word in normalized_words
    ]
    uppercase_counts = [sum(map(str.isupper, word)) for word in words]

    features = [sum(is_insult), sum(is_insult) / num_words]
    for weights in (word_weights, stem_weights):
        num_strong = sum(weight >= 2.5 for weight in weights)
        features += [
            sum(weight**2 for weight in weights) / num_words,
            num_strong,
            num_strong / num_words,
            max(weights, default=0),
        ]
    abusive_positions = [
        i for i in range(len(words)) if is_insult[i] or word_weights[i] >= 2.5
    ]
    return [
        *features,
        sum(any(is_second_person[max(i - 4, 0) : i + 5]) for i in abusive_positions),
        sum(is_second_person) / num_words,
        sum(uppercase_counts) / num_chars,
        sum(
            count > 2 and 2 * count > len(word)
            for count, word in zip(uppercase_counts, words)
        )
        / num_words,
        text.count("!") / num_words,
        sum(character in string.punctuation for character in text) / num_chars,
        text.count("1d10t") / num_words,
        math.log1p(len(words)),
    ]


def test_features_match_reference_implementation():
    rng = random.Random(0)
    lexicon = {"blorb": 3.0, "meh": 1.6, "blorb*": 2.0, "snarfle*": 4.0}
    words = "You your idiot! 1d10t IDIOTS blorb Blorbing, snarfles snarf meh. Été a b c d e f ...".split()
    texts = [" ".join(rng.choices(words, k=i % 25)) for i in range(200)]
    for actual, text in zip(extract_text_features(pa.array(texts), lexicon), texts):
        assert actual.tolist() == pytest.approx(reference_features(text, lexicon))


def test_stratified_folds_distribute_rare_label_evenly(spark):
    examples_df = spark.range(105).selectExpr(
        "xxhash64(id) AS text_key", "double(id < 5) AS label"
    )
    fold_counts = bag(
        assign_stratified_folds(examples_df).groupBy("fold", "label").count().collect()
    )
    assert fold_counts == [
        (fold, label, count) for fold in range(5) for label, count in ((0, 20), (1, 1))
    ]


def test_calibration_matches_isotonic_regression_on_held_out_fold(spark, monkeypatch):
    rng, calibration_rows = random.Random(0), []
    label_rows = [
        (doc_id, int(rng.random() < 0.1 + doc_id % 4 / 4)) for doc_id in range(400)
    ]
    texts = [
        generate_text(doc_id, 20 + doc_id % 7) + " idiot" * (doc_id % 4)
        for doc_id in range(400)
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def spy_fit(
        estimator, predictions_df, original_fit=toxicity.IsotonicRegression.fit
    ):
        calibration_rows.extend(predictions_df.select("raw", "label", "fold").collect())
        return original_fit(estimator, predictions_df)

    monkeypatch.setattr(toxicity.IsotonicRegression, "fit", spy_fit)
    monkeypatch.setattr(toxicity, "TREES", 3)
    calibration = fit_toxicity(docs_df, labels(spark, label_rows)).calibration
    raw_scores = {row.raw for row in calibration_rows}

    def reference_isotonic_fit(raw_score: float) -> float:
        return max(
            min(
                mean(row.label for row in calibration_rows if low <= row.raw <= high)
                for high in raw_scores
                if high >= raw_score
            )
            for low in raw_scores
            if low <= raw_score
        )

    assert {row.fold for row in calibration_rows} == {0} and len(raw_scores) > 3
    assert [
        calibration.predict(raw_score) for raw_score in raw_scores
    ] == pytest.approx(list(map(reference_isotonic_fit, raw_scores)))


def test_learns_unlisted_insults_and_keeps_edge_case_rows(spark):
    rng = random.Random(0)
    insults = ["blorb", "snarfle", "quugly"]
    texts = [
        f"{generate_text(doc_id, 30)} {' '.join(rng.choices(insults, k=3 * (doc_id % 4 == 0)))}"
        for doc_id in range(400)
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows()])
    model = fit_toxicity(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]),
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.select("doc_id", "text").collect()) == bag(
        [*(row for row in enumerate(texts) if row[0] % 4), *edge_case_rows()]
    )
    assert remove_toxic(documents(spark, []), model).count() == 0


def test_falls_back_to_word_list_without_labels(spark, caplog):
    docs_df = documents(spark, [(1, "you stupid idiot"), *edge_case_rows()])
    model = fit_toxicity(docs_df, labels(spark, []))
    assert model.scorer == "word_list" and "too few" in caplog.text
    assert bag(
        (row.doc_id, row.chance >= 0.5)
        for row in model.score(docs_df, "chance").collect()
    ) == bag([(1, True), *((i, False) for i, _ in edge_case_rows())])
    with pytest.raises(ValueError, match="another name"):
        model.score(docs_df)


def test_toxicity_on_held_out_sample_data(spark, large_sample_dir):
    result_df = queries.toxicity_scores(spark, large_sample_dir)
    recall, false_positive_rate = held_out_positive_rates(
        spark, result_df, large_sample_dir, "toxic", col("predicted")
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_sparse_sites_shrink_toward_prior_and_large_sites_follow_observed_rate(spark):
    rng = random.Random(0)
    rates = {
        (f"host{host}", path): rate
        for host in range(10)
        for path, rate in (("a", 0.95 - host / 20), ("b", 0.5 - host / 20))
    }
    rows = [
        (*site, 0.9 if rng.random() < rate else 0.1)
        for site, rate in rates.items()
        for _ in range(100)
    ]
    probe_sites = [
        ("host0", "a"),
        ("host9", "b"),
        ("host0", "new"),
        ("host0", None),
        ("tiny", "a"),
        (None, None),
    ]
    rows += [("tiny", "a", 0.1), *((*site, 0.5) for site in probe_sites)]
    scored_df = with_site_priors(
        spark.createDataFrame(rows, "host string, path string, evidence double")
    )
    rows_by_site = {
        (row.host, row.path): row
        for row in scored_df.filter("evidence = 0.5").collect()
    }
    corpus_rate = sum(row[2] for row in rows) / len(rows)

    assert scored_df.count() == len(rows)
    assert (
        rows_by_site["host0", "a"].score > 0.75
        and rows_by_site["host9", "b"].score < 0.3
    )
    assert rows_by_site["host0", "new"].path_posterior == pytest.approx(
        rows_by_site["host0", None].host_posterior
    )
    assert corpus_rate - 0.15 < rows_by_site["tiny", "a"].path_posterior < corpus_rate
    assert rows_by_site[None, None].score == pytest.approx(0.5)


def test_posteriors_match_reference_implementation(spark):
    rng = random.Random(1)
    sites = [
        (f"host{host}", f"path{path}", (host + 2 * path) / 15)
        for host in range(6)
        for path in range(3)
    ]
    rows = [
        (host, path, rate + rng.uniform(0.01, 0.3))
        for host, path, rate in rng.choices(sites, k=150)
    ]
    corpus_rate = mean(row[2] for row in rows)
    evidence_by_host = defaultdict(list)
    evidence_by_path = defaultdict(list)
    for host, path, evidence in rows:
        evidence_by_host[host].append(evidence)
        evidence_by_path[host, path].append(evidence)

    def estimate_prior_strength(groups: dict, get_prior_mean) -> float:
        ss_within = sum(
            (value - mean(values)) ** 2
            for values in groups.values()
            for value in values
        )
        ss_between = sum(
            len(values) * (mean(values) - get_prior_mean(site)) ** 2
            for site, values in groups.items()
        )
        within_variance = ss_within / (len(rows) - len(groups))
        return max(
            1,
            within_variance * len(rows) / (ss_between - len(groups) * within_variance),
        )

    def posterior_mean(
        values: list[float],
        prior: float,
        prior_strength: float,
        exclude: float | None = None,
    ) -> float:
        other_values = [value for value in values if value != exclude]
        return (sum(other_values) + prior_strength * prior) / (
            len(other_values) + prior_strength
        )

    host_strength = estimate_prior_strength(evidence_by_host, lambda host: corpus_rate)
    path_strength = estimate_prior_strength(
        evidence_by_path,
        lambda site: posterior_mean(
            evidence_by_host[site[0]], corpus_rate, host_strength
        ),
    )
    for row in with_site_priors(
        spark.createDataFrame(rows, "host string, path string, evidence double")
    ).collect():
        host_posterior = posterior_mean(
            evidence_by_host[row.host], corpus_rate, host_strength, row.evidence
        )
        path_posterior = posterior_mean(
            evidence_by_path[row.host, row.path],
            host_posterior,
            path_strength,
            row.evidence,
        )
        odds = (
            row.evidence
            / (1 - row.evidence)
            * (1 - corpus_rate)
            / corpus_rate
            * path_posterior
            / (1 - path_posterior)
        )
        assert row[3:] == pytest.approx(
            (host_posterior, path_posterior, odds / (1 + odds))
        )


@pytest.mark.parametrize("labelled", [0, 100])
def test_every_row_gets_a_quality_score(spark, labelled):
    texts = [
        generate_text(doc_id, 40) if doc_id % 2 else f"buy{doc_id} ### " * 20
        for doc_id in range(100)
    ]
    docs_df = documents(
        spark, [*enumerate(texts), *edge_case_rows(), (9999, generate_long_text())]
    )
    model = fit_quality_model(
        docs_df, labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(labelled)])
    )
    site_cols = parse_host_and_path(
        when(
            col("doc_id") < 9003,
            concat(lit("https://Example.com/"), col("doc_id") % 3, lit("/x")),
        )
    )
    scores = score_quality(docs_df, model, *site_cols).collect()
    assert len(scores) == docs_df.count() and all(0 < row.score < 1 for row in scores)
    assert {(row.host, row.path) for row in scores} == {
        (None, None),
        *(("example.com", path) for path in "012"),
    }
    assert not labelled or all(
        (row.score > 0.5) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(100)
    )
    assert score_quality(documents(spark, []), model, *site_cols).count() == 0


def test_quality_on_held_out_sample_data(spark, large_sample_dir):
    recall, false_positive_rate = held_out_positive_rates(
        spark,
        queries.quality_scores(spark, large_sample_dir),
        large_sample_dir,
        "quality",
        col("kept"),
    )
    assert recall > 0.98 and false_positive_rate < 0.05
