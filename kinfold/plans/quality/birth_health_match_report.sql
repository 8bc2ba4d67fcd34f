SELECT survey_id, caseid, child_index, count(DISTINCT b.row_id) AS birth_rows, count(DISTINCT h.row_id) AS health_rows,
       CASE WHEN health_rows = 0 THEN 'birth_only' WHEN birth_rows = 0 THEN 'health_only' ELSE 'matched' END AS status
FROM (SELECT row_id, survey_id, caseid, bidx AS child_index FROM births) b
FULL JOIN (SELECT row_id, survey_id, caseid, hidx AS child_index FROM child_health) h USING (survey_id, caseid, child_index)
WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(child_index, ' ') <> '' AND child_index <> 'N/A'
GROUP BY survey_id, caseid, child_index
