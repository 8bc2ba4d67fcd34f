-- uses: current_health, current_births, current_women
SELECT survey_id, n_v024 AS region, count(*) AS children, sum(n_v005) / 1e6 AS answered_weight,
       sum(n_v005 * n_h22) / 1e6 AS fever_weight, fever_weight / nullif(answered_weight, 0) AS fever_prop
FROM (SELECT survey_id, caseid, hidx AS bidx, n_h22 FROM current_health WHERE n_h22 IN (0, 1))
JOIN current_births USING (survey_id, caseid, bidx)
JOIN current_women USING (survey_id, caseid)
WHERE n_b8 < 5 AND n_v005 IS NOT NULL
GROUP BY survey_id, n_v024
