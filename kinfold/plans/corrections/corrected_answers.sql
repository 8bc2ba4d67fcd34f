-- Each row of the first delivery, beside the first row of the second delivery that has its key.
SELECT t.*, s.row_id IS NOT NULL AS matched, s.row_id AS new_row_id, s.h22 AS new_h22, s.h31 AS new_h31
FROM (SELECT DISTINCT row_id, survey_id, caseid, hidx, h22, h31, h31b FROM child_health WHERE batch = 0) t
LEFT JOIN (
    FROM child_health
    WHERE batch = 1 AND trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY survey_id, caseid, hidx ORDER BY row_id) = 1
) s USING (survey_id, caseid, hidx)
