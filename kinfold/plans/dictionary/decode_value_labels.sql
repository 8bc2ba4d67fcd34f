-- uses: value_label_table, current_women
WITH book AS (
    FROM value_label_table
    WHERE NOT repeated
      AND row_id IN (SELECT min(row_id) FROM record_spec WHERE record_name = 'REC01' GROUP BY survey_id, var_name)
)
SELECT w.survey_id, caseid, a.meaning AS region_name, b.meaning AS residence, c.meaning AS schooling, d.meaning AS wealth
FROM current_women w
LEFT JOIN book a ON a.survey_id = w.survey_id AND a.var_name = 'V024' AND a.code_number = n_v024
LEFT JOIN book b ON b.survey_id = w.survey_id AND b.var_name = 'V025' AND b.code_number = n_v025
LEFT JOIN book c ON c.survey_id = w.survey_id AND c.var_name = 'V106' AND c.code_number = n_v106
LEFT JOIN book d ON d.survey_id = w.survey_id AND d.var_name = 'V190' AND d.code_number = n_v190
