-- uses: current_births, current_women, current_health, numbered_health, judgements, sources_used
WITH treated AS (
    SELECT survey_id, caseid, bidx, bool_or(n_full = 1) AS fully, bool_or(n_any = 1) AS at_all
    FROM sources_used JOIN judgements USING (survey_id, var_name)
    WHERE sheet = 'reviewed' GROUP BY ALL
),
covered AS (
    SELECT DISTINCT survey_id, (survey_id NOT IN (SELECT survey_id FROM numbered_health WHERE fever))::INTEGER AS use_ari
    FROM flag_sheets WHERE sheet = 'reviewed'
)
SELECT survey_id, caseid, bidx, n_v024 AS region, n_v001 AS cluster, n_v005 / 1e6 AS weight, use_ari,
       if(n_b8 < 5, 1, 0) AS young,
       if(young = 1 AND if(use_ari = 1, ari, fever), 1, 0) AS is_case,
       if(is_case = 1 AND fully, 1, 0) AS full_treat,
       if(is_case = 1 AND at_all, 1, 0) AS any_treat
FROM current_births
JOIN covered USING (survey_id)
JOIN current_women USING (survey_id, caseid)
LEFT JOIN (SELECT survey_id, caseid, hidx AS bidx, fever, ari FROM current_health) USING (survey_id, caseid, bidx)
LEFT JOIN treated USING (survey_id, caseid, bidx)
WHERE n_v005 IS NOT NULL
