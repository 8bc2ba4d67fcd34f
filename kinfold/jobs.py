"""Registry of jobs by name, used by the CLI and schedulers."""

from kinfold.plans.antimalarial.analysis import antimalarial_child_analysis
from kinfold.plans.antimalarial.manifest import (
    antimalarial_by_child_manifest,
    antimalarial_input_manifest,
)
from kinfold.plans.antimalarial.study import antimalarial_study_run
from kinfold.plans.antimalarial.use import (
    antimalarial_regional_summary,
    antimalarial_use_by_child,
)
from kinfold.plans.corrections.batches import (
    accumulate_sparse_answers,
    upsert_health_batches,
)
from kinfold.plans.corrections.join_updates import (
    overwrite_answers_from_lookup,
    replace_matched_rows,
    update_matched_answers,
)
from kinfold.plans.demography.birth_histories import (
    birth_intervals,
    under_five_mortality,
)
from kinfold.plans.demography.weights import (
    approx_distinct_respondents,
    approx_weight_quantiles,
    rake_survey_weights,
)
from kinfold.plans.dictionary.code_books import decode_value_labels, value_label_table
from kinfold.plans.dictionary.layout import infer_join_keys, requested_column_layout
from kinfold.plans.dictionary.variables import label_drift_report, variable_catalog
from kinfold.plans.extract.export_audit import audit_record_export
from kinfold.plans.extract.exports import (
    export_records_csv,
    nested_household_records,
    sorted_birth_export,
)
from kinfold.plans.extract.flat import (
    dictionary_driven_extract,
    flat_birth_extract,
    flat_extract_from_files,
    flat_member_extract,
    requested_variable_extract,
)
from kinfold.plans.fever.breakdowns import (
    treatment_by_subgroup,
    treatment_source_mix,
    treatment_trend_by_country,
)
from kinfold.plans.fever.manifest import fever_input_manifest
from kinfold.plans.fever.manifest_run import fever_run_from_manifest
from kinfold.plans.fever.outcomes import child_fever_outcomes
from kinfold.plans.fever.refresh import refresh_changed_surveys
from kinfold.plans.fever.summaries import (
    cluster_fever_summary,
    national_fever_summary,
    regional_fever_summary,
)
from kinfold.plans.fever.symptoms import route_children_by_symptom
from kinfold.plans.fever.uncertainty import (
    bootstrap_treatment_error,
    treatment_standard_errors,
)
from kinfold.plans.files.inventory import (
    file_inventory,
    missing_download_files,
    resolve_record_files,
)
from kinfold.plans.flags.audit import (
    flag_consistency_report,
    flag_sheet_changes,
    unreviewed_questions_in_use,
)
from kinfold.plans.flags.sheet import keyword_guess_accuracy, question_flag_sheet
from kinfold.plans.flags.wordings import (
    question_label_families,
    suggest_flags_from_similar_labels,
)
from kinfold.plans.geography.clusters import cluster_boundary_check, cluster_locations
from kinfold.plans.geography.maps import survey_map_layers
from kinfold.plans.indicators.national import (
    indicator_treatment_correlation,
    national_with_indicators,
)
from kinfold.plans.indicators.nearest_year import (
    indicator_gap_report,
    survey_indicators,
)
from kinfold.plans.indicators.series import (
    indicator_observations,
    indicator_series_filled,
)
from kinfold.plans.ingest.load import (
    append_new_surveys,
    coalesce_moved_variable,
    ingest_record_family,
    read_listed_records,
)
from kinfold.plans.ingest.profile import (
    header_drift_report,
    record_line_quarantine,
    tables_with_data,
    variable_fill_profile,
)
from kinfold.plans.ingest.survey_files import import_survey_files
from kinfold.plans.models.children import (
    infant_death_risk_model,
    predict_child_treatment,
)
from kinfold.plans.models.national import predict_national_treatment
from kinfold.plans.models.question_flags import learn_question_flags
from kinfold.plans.quality.births import birth_consistency_checks
from kinfold.plans.quality.links import (
    birth_health_match_report,
    damaged_key_repair,
    join_cardinality_audit,
    woman_household_mismatches,
)
from kinfold.plans.selection.availability import fever_data_availability
from kinfold.plans.selection.countries import (
    country_name_mismatches,
    survey_catalog,
    survey_country_reconciliation,
)
from kinfold.plans.selection.eligibility import (
    eligible_surveys,
    endemic_country_coverage,
    latest_survey_per_country,
)
from kinfold.plans.study import apply_returned_sheet, fever_study_run
from kinfold.streaming.health import (
    stream_daily_load_volume,
    stream_health_upsert,
    stream_regional_fever_counts,
)
from kinfold.streaming.pairs import stream_birth_health_pairs
from kinfold.streaming.surveys import (
    stream_fever_availability,
    stream_new_survey_downloads,
    stream_survey_readiness,
)

JOBS = {
    job.__name__: job
    for job in (
        antimalarial_input_manifest,
        antimalarial_by_child_manifest,
        antimalarial_use_by_child,
        antimalarial_regional_summary,
        upsert_health_batches,
        accumulate_sparse_answers,
        update_matched_answers,
        overwrite_answers_from_lookup,
        replace_matched_rows,
        under_five_mortality,
        birth_intervals,
        approx_distinct_respondents,
        approx_weight_quantiles,
        rake_survey_weights,
        value_label_table,
        decode_value_labels,
        infer_join_keys,
        requested_column_layout,
        variable_catalog,
        label_drift_report,
        audit_record_export,
        export_records_csv,
        sorted_birth_export,
        nested_household_records,
        flat_extract_from_files,
        flat_birth_extract,
        flat_member_extract,
        dictionary_driven_extract,
        treatment_source_mix,
        treatment_by_subgroup,
        treatment_trend_by_country,
        fever_input_manifest,
        child_fever_outcomes,
        refresh_changed_surveys,
        cluster_fever_summary,
        regional_fever_summary,
        national_fever_summary,
        route_children_by_symptom,
        treatment_standard_errors,
        bootstrap_treatment_error,
        resolve_record_files,
        file_inventory,
        missing_download_files,
        flag_sheet_changes,
        flag_consistency_report,
        unreviewed_questions_in_use,
        question_flag_sheet,
        keyword_guess_accuracy,
        suggest_flags_from_similar_labels,
        question_label_families,
        national_with_indicators,
        indicator_treatment_correlation,
        survey_indicators,
        indicator_gap_report,
        indicator_observations,
        indicator_series_filled,
        ingest_record_family,
        coalesce_moved_variable,
        read_listed_records,
        append_new_surveys,
        record_line_quarantine,
        header_drift_report,
        tables_with_data,
        variable_fill_profile,
        import_survey_files,
        survey_map_layers,
        requested_variable_extract,
        cluster_locations,
        cluster_boundary_check,
        fever_run_from_manifest,
        apply_returned_sheet,
        antimalarial_study_run,
        antimalarial_child_analysis,
        predict_child_treatment,
        infant_death_risk_model,
        predict_national_treatment,
        learn_question_flags,
        birth_consistency_checks,
        join_cardinality_audit,
        birth_health_match_report,
        damaged_key_repair,
        woman_household_mismatches,
        fever_data_availability,
        country_name_mismatches,
        survey_country_reconciliation,
        survey_catalog,
        eligible_surveys,
        latest_survey_per_country,
        endemic_country_coverage,
        fever_study_run,
        stream_health_upsert,
        stream_regional_fever_counts,
        stream_daily_load_volume,
        stream_birth_health_pairs,
        stream_fever_availability,
        stream_new_survey_downloads,
        stream_survey_readiness,
    )
}
