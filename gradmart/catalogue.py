"""Registry of built-in jobs. Each takes a SparkSession and a warehouse (or its path) and returns a DataFrame."""

from gradmart.learning import absorption as absorption_model
from gradmart.learning import imputation, segments
from gradmart.learning import pay as pay_effects
from gradmart.loading import (
    bucketed,
    dimensions,
    facts,
    master_data,
    rebuild,
    rekeying,
    serving,
    validation,
    wages,
    weekly,
)
from gradmart.quality import (
    database,
    duplicates,
    grain,
    histories,
    keys,
    profile,
    values,
)
from gradmart.reports import (
    absorption,
    exports,
    history,
    overview,
    participation,
    pay,
    ratings,
    reasons,
    selections,
    workplaces,
)
from gradmart.rollups import jobs as rollups
from gradmart.rollups import policy, scoped
from gradmart.streaming import jobs as streams

JOBS_BY_TOPIC = {
    "Everyday requests": (
        overview.responses_by_programme_year,
        overview.job_wait_by_programme,
        overview.rating_by_indicator,
        overview.absorption_for_year,
        overview.outcomes_by_funding_and_employer,
        overview.outcome_measures,
        overview.rating_measures,
        overview.choice_measures,
        overview.policy_comparison,
        overview.best_pay_by_participation,
    ),
    "Dashboard selections": (
        selections.facts_behind_chart,
        selections.employer_search,
        selections.week_against_latest,
        selections.outcomes_per_principal,
        selections.filter_options,
        selections.dashboard_tiles,
    ),
    "Absorption": (
        absorption.absorption_rate,
        absorption.drill_down,
        absorption.hierarchy_subtotals,
        absorption.status_distribution,
        absorption.cohort_trend,
        absorption.job_search_timing,
        absorption.job_wait_curve,
        absorption.degree_level_comparison,
        absorption.programme_scorecard,
        absorption.follow_up_list,
    ),
    "Pay": (
        pay.wage_rates,
        pay.pay_to_wage_ratio,
        pay.pay_bands,
        pay.pay_percentiles,
        pay.pay_outliers,
        pay.estimated_pay_quantiles,
    ),
    "Workplaces": (
        workplaces.outcomes_as_answered,
        workplaces.outcomes_restated,
        workplaces.workplaces_by_place,
        workplaces.top_employers,
        workplaces.frequent_employers,
    ),
    "Ratings and reasons": (
        ratings.rating_distribution,
        ratings.competency_gap,
        ratings.ratings_by_outcome,
        ratings.rating_correlations,
        reasons.mismatch_reasons,
        reasons.reason_sets,
    ),
    "History and participation": (
        history.snapshot_trend,
        history.snapshot_diff,
        history.status_transitions,
        history.status_spells,
        participation.response_rate,
        participation.nonresponse_weights,
        participation.weighted_absorption,
    ),
    "Exports": (
        exports.export_outcomes,
        exports.export_ratings,
        exports.export_choices,
        exports.coded_answers,
        serving.publish_serving_copy,
        bucketed.ratings_from_bucketed_copy,
    ),
    "Rollups": (
        rollups.rollup_main,
        rollups.rollup_job_wait,
        rollups.rollup_pay,
        rollups.rollup_job_fit,
        rollups.rollup_employers,
        rollups.rollup_businesses,
        rollups.rollup_further_study,
        rollups.rollup_ratings,
        rollups.rollup_choices,
        rollups.pay_from_rollup,
        rollups.respondents_from_rollup,
        rollups.respondents_from_sketches,
        rollups.merge_latest_ratings,
        policy.change_policy,
        scoped.rollups_per_principal,
    ),
    "Loading": (
        weekly.load_week,
        weekly.load_outcome_snapshot,
        validation.validate_submissions,
        facts.load_ratings,
        facts.load_choices,
        facts.submission_versions,
        wages.submission_wage_flags,
        wages.restate_wage_flags,
        dimensions.load_graduates,
        dimensions.load_further_study,
        dimensions.load_employers,
        dimensions.load_businesses,
        dimensions.load_new_options,
        master_data.load_programme_history,
        rekeying.rebuild_employer_keys,
        rebuild.rebuild_with_interim_loads,
    ),
    "Audits": (
        profile.column_profile,
        profile.freshness,
        profile.current_version_list,
        profile.option_usage,
        database.totals_through_database,
        keys.check_star_keys,
        grain.check_fact_grain,
        histories.check_version_history,
        values.check_fact_values,
        values.check_uniform_ratings,
        duplicates.employer_duplicates,
        duplicates.graduate_duplicates,
    ),
    "Live views": (
        streams.live_outcomes,
        streams.live_choices,
        streams.live_submission_counts,
        streams.live_answers,
        streams.live_absorption,
    ),
    "Models": (
        absorption_model.predict_absorption,
        pay_effects.pay_model,
        segments.rating_segments,
        imputation.impute_ratings,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
