-- uses: current_births, numbered_health
SELECT b.survey_id, b.caseid, bidx, n_b8 AS b8, count(DISTINCT h.row_id) AS deliveries,
       first(n_h22 ORDER BY h.row_id) FILTER (n_h22 IS NOT NULL) AS h22,
       first(n_h31 ORDER BY h.row_id) FILTER (n_h31 IS NOT NULL) AS h31,
       first(n_h31b ORDER BY h.row_id) FILTER (n_h31b IS NOT NULL) AS h31b,
       first(n_h31c ORDER BY h.row_id) FILTER (n_h31c IS NOT NULL) AS h31c
FROM current_births b JOIN numbered_health h ON h.survey_id = b.survey_id AND h.caseid = b.caseid AND hidx = bidx
GROUP BY b.survey_id, b.caseid, bidx, n_b8
