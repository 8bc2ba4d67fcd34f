-- uses: current_births
SELECT survey_id, caseid, b.bidx, b.n_b3 AS born, (1 + count(*) FILTER (s.n_b3 < b.n_b3))::INTEGER AS birth_order,
       count(*) FILTER (s.n_b3 = b.n_b3)::INTEGER AS same_month,
       b.n_b3 - max(s.n_b3) FILTER (s.n_b3 < b.n_b3) AS months_before,
       min(s.n_b3) FILTER (s.n_b3 > b.n_b3) - b.n_b3 AS months_after
FROM current_births b JOIN current_births s USING (survey_id, caseid)
WHERE b.n_b3 IS NOT NULL
GROUP BY survey_id, caseid, b.bidx, b.n_b3
