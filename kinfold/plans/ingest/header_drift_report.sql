-- uses: chosen_files
WITH found AS (
    SELECT survey_id, record_name, var_name, max(place) AS place
    FROM (SELECT *, unnest(header) AS var_name, generate_subscripts(header, 1) AS place FROM chosen_files)
    GROUP BY ALL
),
declared AS (SELECT survey_id, record_name, var_name, min(row_id) AS first_row FROM record_spec GROUP BY ALL)
SELECT survey_id, record_name, path,
       coalesce(list(var_name ORDER BY var_name) FILTER (place IS NULL), []) AS missing_names,
       coalesce(list(var_name ORDER BY var_name) FILTER (first_row IS NULL), []) AS extra_names,
       list(var_name ORDER BY place) FILTER (place + first_row IS NOT NULL)
           IS DISTINCT FROM list(var_name ORDER BY first_row) FILTER (place + first_row IS NOT NULL) AS reordered
FROM (FROM found FULL JOIN declared USING (survey_id, record_name, var_name))
JOIN chosen_files USING (survey_id, record_name)
WHERE header IS NOT NULL
GROUP BY survey_id, record_name, path
