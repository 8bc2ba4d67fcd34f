-- uses: child_fever_outcomes, sources_used
WITH ill AS (SELECT *, sum(weight) OVER (PARTITION BY survey_id) AS total FROM child_fever_outcomes WHERE is_case = 1),
first_labels AS (SELECT survey_id, var_name, first(label ORDER BY row_id) AS label FROM record_spec GROUP BY ALL)
SELECT survey_id, var_name, label, count(*) AS cases, sum(weight) AS weighted_cases,
       sum(weight) / nullif(max(total), 0) AS share,
       rank() OVER (PARTITION BY survey_id ORDER BY count(*) DESC)::INTEGER AS source_rank
FROM ill JOIN sources_used USING (survey_id, caseid, bidx) LEFT JOIN first_labels USING (survey_id, var_name)
GROUP BY survey_id, var_name, label
