"""Registry of built-in jobs, keyed by name."""

from voxtally.plans import (
    audits,
    checks,
    cleaning,
    comments,
    estimates,
    intake,
    learning,
    merges,
    names,
    profiles,
    reports,
    runs,
    scoring,
)
from voxtally.streaming import loading, monitors, scores

_JOBS = (
    runs.survey_refresh,
    runs.score_tables_export,
    runs.survey_five_stage_run,
    checks.stage_output_checks,
    checks.signup_quality_run,
    checks.response_quarantine,
    intake.load_raw_dump,
    intake.export_data_dictionary,
    intake.export_files_ingest,
    intake.export_files_audit,
    intake.export_header_drift,
    intake.export_type_inference,
    intake.exports_to_company_scores,
    intake.responses_csv_round_trip,
    profiles.response_preview,
    profiles.null_counts,
    profiles.survey_profile_report,
    profiles.approx_column_profile,
    profiles.numeric_coercion_report,
    profiles.approx_frequent_spellings,
    cleaning.cleaned_company_names,
    cleaning.company_dimension,
    cleaning.responses_with_company_id,
    cleaning.nps_categories,
    cleaning.channel_mentions,
    cleaning.age_categories,
    cleaning.income_categories,
    cleaning.ratings_as_percentages,
    cleaning.company_sector_names,
    cleaning.survey_enriched_responses,
    scoring.importance_by_attribute,
    scoring.company_nps,
    scoring.region_counts,
    scoring.company_cx_scores,
    scoring.sector_cx_scores,
    scoring.company_subsector_scores,
    scoring.subsector_cx_scores,
    scoring.subsector_lookup_gate,
    reports.cx_index_hierarchy,
    reports.company_scorecard,
    reports.sector_league_table,
    reports.attribute_priorities,
    reports.nps_by_demographics,
    reports.channel_scores,
    reports.region_sector_scores,
    reports.answer_frequencies,
    reports.company_rolling_nps,
    reports.score_changes_between_runs,
    audits.daily_cleaning_losses,
    audits.unmapped_category_values,
    audits.repeated_response_ids,
    audits.careless_response_rates,
    audits.company_sector_conflicts,
    audits.alias_usage_audit,
    audits.lookup_id_drift,
    audits.subsector_sector_mismatches,
    audits.cx_missing_rating_effect,
    comments.comment_sentiment_model,
    comments.comment_sentiment_pretrained,
    comments.comment_sentiment_lexicon,
    comments.update_comment_labels,
    comments.sentiment_label_accuracy,
    comments.sentiment_classifier_training,
    comments.sentiment_by_nps_category,
    comments.complaint_terms_by_sector,
    comments.comment_review_sample,
    comments.comment_topics,
    names.company_reach_and_loyalty,
    names.competitor_overlap,
    names.company_name_near_matches,
    names.company_name_clusters,
    estimates.nps_margins_of_error,
    estimates.cx_bootstrap_intervals,
    estimates.credible_company_scores,
    estimates.rating_scale_reliability,
    estimates.approx_cx_quartiles,
    estimates.raked_response_weights,
    estimates.raked_sector_scores,
    learning.satisfaction_drivers,
    learning.missing_nps_prediction,
    learning.respondent_segments,
    learning.subsector_suggestions,
    merges.merge_responses,
    merges.company_registry_merge,
    merges.rekeyed_subsector_lookup,
    scores.stream_company_scores,
    scores.stream_sector_scores,
    scores.stream_hourly_sector_nps,
    scores.stream_latest_response_nps,
    loading.stream_enriched_responses,
    loading.stream_export_intake,
    monitors.stream_unassigned_companies,
    monitors.stream_signup_checks,
)

JOBS = {job.__name__: job for job in _JOBS}
