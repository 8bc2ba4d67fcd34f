-- uses: eligible_surveys, keyword_guesses
SELECT s.row_id, s.survey_id, s.file_code, s.record_name, record_type_value, s.var_name, s.label, start_pos, len,
       occurrences, field_type, if(e.row_id IS NULL, guesses[1], NULL) AS full_guess, note,
       if(e.row_id IS NULL, guesses[2], NULL) AS any_guess, any_treat, full_treat
FROM record_spec s
JOIN keyword_guesses g ON g.label IS NOT DISTINCT FROM s.label
LEFT JOIN flag_sheets e
       ON e.sheet = 'earlier' AND e.var_name = s.var_name AND e.file_code = regexp_replace(s.file_code, '^[0-9]+\.', '')
WHERE starts_with(s.var_name, 'H32') AND s.survey_id IN (SELECT survey_id FROM eligible_surveys)
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY e.row_id) = 1
