-- uses: judgements
WITH firsts AS (
    SELECT *, regexp_replace(file_code, '^[0-9]+\.', '') AS survey_name
    FROM judgements WHERE file_code IS NOT NULL AND var_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet, survey_name, var_name ORDER BY row_id) = 1
)
SELECT survey_name, var_name, e.n_full AS old_full, e.n_any AS old_any, r.n_full AS new_full, r.n_any AS new_any,
       CASE WHEN e.row_id IS NULL THEN 'added'
            WHEN r.row_id IS NULL THEN 'dropped'
            WHEN old_full IS NOT DISTINCT FROM new_full AND old_any IS NOT DISTINCT FROM new_any THEN 'same'
            ELSE 'changed' END AS status
FROM (FROM firsts WHERE sheet = 'earlier') e
FULL JOIN (FROM firsts WHERE sheet = 'reviewed') r USING (survey_name, var_name)
