"""The reports that can be asked for by name, each a function of a session and an ``Origin``."""

from askmill.analytics import queries as marts
from askmill.analytics.posts import queries as posts
from askmill.analytics.tags import queries as tags
from askmill.analytics.users import queries as users
from askmill.learning import queries as learning
from askmill.plans import queries as plans
from askmill.quality import queries as quality
from askmill.sketches import queries as sketches

REPORTS = {
    report.__name__: report
    for report in (
        marts.technology_trends,
        marts.user_engagement,
        marts.question_quality_monthly,
        marts.answer_performance,
        marts.answers_wide_table,
        tags.tag_monthly_momentum,
        tags.rising_and_falling_tags,
        tags.tag_lifecycle,
        tags.tag_cooccurrence,
        tags.tag_ecosystems,
        tags.tag_migration,
        tags.top_questions_per_tag,
        tags.top_answerers_per_tag,
        tags.tag_answer_health,
        users.contributor_funnel,
        users.location_activity,
        users.editor_activity,
        users.monthly_active_users,
        users.signup_cohort_retention,
        users.newcomer_return,
        users.posting_sessions,
        users.posting_streaks,
        users.user_expertise_rank,
        users.help_network_components,
        posts.question_traits_outcomes,
        posts.unanswered_backlog,
        posts.asking_time_heatmap,
        posts.answer_order_effect,
        posts.outscored_accepted_answers,
        posts.answer_concentration,
        posts.answerer_track_record,
        posts.all_posts_union,
        posts.activity_rollup,
        plans.question_version_ranks,
        plans.lookup_clustered_answers,
        plans.user_snapshot_diff,
        plans.tag_snapshot_diff,
        quality.key_tests,
        quality.relationship_tests,
        quality.answer_count_drift,
        quality.tag_count_drift,
        quality.unmatched_tag_tokens,
        quality.answer_clustering,
        sketches.approx_tag_contributors,
        sketches.approx_tag_audience_overlap,
        sketches.approx_answer_time_quantiles,
        sketches.approx_frequent_title_terms,
        learning.predict_accepted_answer,
        learning.predict_user_return,
        learning.suggest_question_tags,
        learning.recommend_tags_to_answerers,
        learning.segment_users,
        learning.forecast_tag_volume,
        learning.discover_question_topics,
    )
}

# These look at what a refresh leaves out or has not seen yet, so they need the source folder.
SOURCE_REPORTS = {
    report.__name__: report
    for report in (
        quality.declared_schema_check,
        quality.drifted_source_files,
        quality.column_profile,
        quality.layer_reconciliation,
    )
}

# These look at what only a warehouse has.
WAREHOUSE_REPORTS = {
    report.__name__: report for report in (quality.drifted_landed_folders,)
}
