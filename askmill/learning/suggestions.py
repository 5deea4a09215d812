"""Tag suggestions for new questions and tag recommendations for answerers.

Both models are tables of association rules, mined from co-occurrence counts and applied with a join,
so their size is not limited by a single machine's memory. Rules must meet a minimum confidence, which
also caps the number of rules per word or tag at the tags per question divided by that minimum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    col,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
)

from askmill.analytics.tags.relations import count_tag_pairs, count_tag_sets
from askmill.analytics.tags.standings import join_answers_to_tags
from askmill.functions.measures import row_count
from askmill.functions.time import DAY, elapsed_micros, in_years, year_start
from askmill.operators.joins import lookup_join
from askmill.operators.ranking import top_n_per_group
from askmill.plans.marts import explode_question_tags
from askmill.scratch import materialize

# A word must raise a tag's probability by at least MIN_WORD_GAIN. WORD_SMOOTHING is a pseudocount
# added to the word's question count, so that a word seen once does not get full confidence.
MIN_WORD_GAIN = 0.1
WORD_SMOOTHING = 2

# Minimum confidence for a rule A -> B: the fraction of questions tagged A that are also tagged B.
MIN_TAG_CONFIDENCE = 0.01
INTEREST_HALF_LIFE = 3 * 365 * DAY


def suggest_tags(
    questions: DataFrame, tags: DataFrame, year: int, top_n: int = 3
) -> DataFrame:
    """Suggest the most likely tags for each question in ``year`` from its ``words``, training on earlier questions.

    Falls back to the most popular tags when the word rules yield too few candidates.
    """
    questions = materialize(
        questions.select("question_id", "creation_date", "tags", "words")
    )
    history = questions.filter(col("creation_date") < year_start(year))
    new_questions = questions.filter(in_years("creation_date", [year]))
    tagged_questions = explode_question_tags(history, tags)
    prior = col("count") / history.agg(row_count()).scalar()
    tag_priors = materialize(
        tagged_questions.groupBy("tag_name")
        .count()
        .select("tag_name", prior.alias("share"))
    )

    new_question_words = new_questions.select(
        "question_id", explode("words").alias("word")
    )
    votes = lookup_join(
        new_question_words,
        _mine_word_rules(history, tagged_questions, tag_priors),
        ["word"],
    )
    popular_tags = tag_priors.orderBy(desc("share"), "tag_name").take(top_n)
    fallback_tags = lit([row.tag_name for row in popular_tags]).cast("array<string>")
    fallbacks = new_questions.select(
        "question_id", posexplode(fallback_tags).alias("popularity", "tag_name")
    )
    return _select_top_tags(votes, fallbacks, "question_id", top_n)


def _mine_word_rules(
    history: DataFrame, tagged_questions: DataFrame, tag_priors: DataFrame
) -> DataFrame:
    """Mine word-to-tag rules, each weighted by the square of its gain (confidence minus the tag's prior)."""
    word = explode("words").alias("word")
    word_counts = (
        history.select(word).groupBy("word").agg(row_count().alias("with_word"))
    )
    cooccurrences = (
        tagged_questions.select("tag_name", word).groupBy("word", "tag_name").count()
    )
    candidate_rules = (
        cooccurrences.join(word_counts, "word")
        .withColumn("confidence", col("count") / (col("with_word") + WORD_SMOOTHING))
        .filter(col("confidence") >= MIN_WORD_GAIN)
    )
    gain = col("confidence") - col("share")
    return (
        candidate_rules.join(tag_priors, "tag_name")
        .filter(gain >= MIN_WORD_GAIN)
        .select("word", "tag_name", (gain * gain).alias("vote"))
    )


def recommend_tags(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    before_year: int,
    top_n: int = 5,
) -> DataFrame:
    """Return ranked recommendations for each answerer among tags that only other users have answered in.

    Tags are scored by co-occurrence with the tags in the user's history, with recent answers
    weighted more heavily. Tags with the most answerers serve as a fallback. Activity from
    ``before_year`` onward does not affect the ranking.
    """
    cutoff = year_start(before_year)
    before_cutoff = col("creation_date") < cutoff
    recency_weight = F.pow(
        0.5, elapsed_micros(cutoff, "creation_date") / INTEREST_HALF_LIFE
    )
    past_answers = answers.filter(before_cutoff).select(
        "question_id", "owner_user_id", "creation_date"
    )
    user_interests = materialize(
        join_answers_to_tags(questions, past_answers, tags)
        .groupBy(col("owner_user_id").alias("user_id"), "tag_name")
        .agg(F.sum(recency_weight).alias("interest"))
    )
    # This window is unpartitioned, but its input has only one row per tag.
    popularity_rank = row_number().over(Window.orderBy(desc("count"), "tag_name")) - 1
    eligible_tags = materialize(
        user_interests.groupBy("tag_name")
        .count()
        .select("tag_name", popularity_rank.alias("popularity"))
    )

    rules = _mine_tag_rules(
        explode_question_tags(questions.filter(before_cutoff), tags)
    )
    votes = lookup_join(
        user_interests.withColumnRenamed("tag_name", "known"),
        rules.join(eligible_tags, "tag_name", "left_semi"),
        ["known"],
    ).select("user_id", "tag_name", (col("interest") * col("confidence")).alias("vote"))

    # For a user with n tags, the n + top_n most popular tags include top_n new ones, if that many exist.
    rank_range = sequence(lit(0), (row_count() + top_n - 1).cast("int"))
    fallback_ranks = user_interests.groupBy("user_id").agg(rank_range.alias("places"))
    fallbacks = fallback_ranks.select(
        "user_id", explode("places").alias("popularity")
    ).join(eligible_tags, "popularity")
    return _select_top_tags(votes, fallbacks, "user_id", top_n, excluded=user_interests)


def _mine_tag_rules(tagged_questions: DataFrame) -> DataFrame:
    """Mine tag-to-tag rules. Confidence is the smoothed fraction of ``known``'s questions with the other tag."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            col(f"tag_{antecedent}").alias("known"),
            col(f"tag_{consequent}").alias("tag_name"),
            (col("pair_count") / (col(f"count_{antecedent}") + 1)).alias("confidence"),
        )

    rules = count_tag_pairs(count_tag_sets(tagged_questions)).select(
        inline(array(build_rule("a", "b"), build_rule("b", "a")))
    )
    return rules.filter(col("confidence") >= MIN_TAG_CONFIDENCE)


def _select_top_tags(
    votes: DataFrame,
    fallbacks: DataFrame,
    key_col: str,
    top_n: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top tags per key, ordered by total ``vote`` and then by fallback ``popularity`` rank."""
    candidates = votes.unionByName(fallbacks, allowMissingColumns=True).withColumn(
        "allowed", lit(True)
    )
    if excluded is not None:
        exclusions = excluded.select(key_col, "tag_name", lit(False).alias("allowed"))
        candidates = candidates.unionByName(exclusions, allowMissingColumns=True)
    # Sum votes as fixed-point integers so that scores are order-independent and ties are deterministic.
    scores = (
        candidates.groupBy(key_col, "tag_name")
        .agg(
            F.sum((col("vote") * 1e6).cast("long")).alias("score"),
            F.min("popularity").alias("popularity"),
            bool_and("allowed").alias("allowed"),
        )
        .filter("allowed")
    )
    order_by = [desc_nulls_last("score"), asc_nulls_last("popularity"), "tag_name"]
    return top_n_per_group(scores, [key_col], order_by, top_n).select(
        key_col, "list_position", "tag_name"
    )
