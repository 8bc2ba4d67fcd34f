-- uses: numbered_health
SELECT survey_id, first(file_code ORDER BY row_id) AS file_code,
       (survey_id IN (SELECT survey_id FROM numbered_health WHERE fever))::INTEGER AS has_fever_data,
       (survey_id IN (SELECT survey_id FROM numbered_health WHERE ari))::INTEGER AS has_ari_data,
       first(label ORDER BY row_id) FILTER (var_name = 'H22') AS h22_label,
       first(label ORDER BY row_id) FILTER (var_name = 'H31') AS h31_label,
       first(label ORDER BY row_id) FILTER (var_name = 'H31B') AS h31b_label,
       first(label ORDER BY row_id) FILTER (var_name = 'H31C') AS h31c_label
FROM record_spec
GROUP BY survey_id
HAVING bool_or(var_name IN ('H22', 'H31', 'H31B', 'H31C'))
    OR survey_id IN (SELECT survey_id FROM numbered_health WHERE fever OR ari)
