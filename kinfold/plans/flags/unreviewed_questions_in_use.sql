-- uses: judgements, sources_used
WITH reviewed AS (FROM judgements WHERE sheet = 'reviewed' AND survey_id IS NOT NULL),
used AS (
    SELECT survey_id, var_name, count(*) AS yes_answers, survey_id IN (SELECT survey_id FROM reviewed) AS on_sheet
    FROM sources_used GROUP BY survey_id, var_name
)
SELECT survey_id, var_name, yes_answers,
       CASE WHEN NOT on_sheet THEN 'survey_not_reviewed'
            WHEN count(row_id) = 0 THEN 'question_missing'
            WHEN (bool_or(n_full = 1) AND bool_or(n_full = 0)) OR (bool_or(n_any = 1) AND bool_or(n_any = 0)) THEN 'conflict'
            WHEN count(*) FILTER (n_full IN (0, 1)) = 0 OR count(*) FILTER (n_any IN (0, 1)) = 0 THEN 'unanswered'
       END AS problem
FROM used LEFT JOIN reviewed USING (survey_id, var_name)
GROUP BY survey_id, var_name, yes_answers, on_sheet
HAVING problem IS NOT NULL
