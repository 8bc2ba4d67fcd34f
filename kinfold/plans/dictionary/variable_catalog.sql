-- uses: worded_spec
WITH usual AS (
    SELECT var_name, wording AS usual_label
    FROM worded_spec WHERE wording IS NOT NULL GROUP BY var_name, wording
    QUALIFY row_number() OVER (PARTITION BY var_name ORDER BY count(DISTINCT survey_id) DESC, wording) = 1
)
SELECT var_name, count(DISTINCT survey_id) AS surveys, list_sort(list(DISTINCT record_name)) AS records,
       min(len) AS min_len, max(len) AS max_len, count(DISTINCT wording) AS wordings, usual_label
FROM worded_spec LEFT JOIN usual USING (var_name)
GROUP BY var_name, usual_label
