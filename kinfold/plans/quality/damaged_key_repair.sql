SELECT b.survey_id, b.caseid, count(DISTINCT b.row_id) AS birth_rows, count(DISTINCT w.caseid) AS candidates,
       CASE candidates WHEN 0 THEN 'orphan' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS status,
       if(candidates = 1, min(w.caseid), NULL) AS repaired_caseid
FROM (FROM births ANTI JOIN women USING (survey_id, caseid) WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A') b
LEFT JOIN (FROM women WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A') w
       ON w.survey_id = b.survey_id AND trim(w.caseid, ' ') = trim(b.caseid, ' ')
GROUP BY b.survey_id, b.caseid
