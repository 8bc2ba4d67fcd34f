-- uses: regional_fever_summary
SELECT survey_id, (SELECT arg_min(file_code, row_id) FROM record_spec s WHERE s.survey_id = n.survey_id) AS file_code,
       n.* EXCLUDE (survey_id),
       full_treat_count / nullif(fever_count, 0) AS fever_full_treat_prop,
       any_treat_count / nullif(fever_count, 0) AS fever_any_treat_prop,
       fever_count / nullif(total_young, 0) AS fever_occurrence_prop
FROM (SELECT survey_id, sum(COLUMNS('^total_.*|.*_count$')) AS "\0" FROM regional_fever_summary GROUP BY survey_id) n
