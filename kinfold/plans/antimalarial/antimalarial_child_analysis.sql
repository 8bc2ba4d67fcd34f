-- uses: antimalarial_use_by_child, current_births, current_women, current_households, current_members
-- uses: good_lines, coalesce_moved_variable, cluster_locations
WITH last_lines AS (
    SELECT survey_id, record_name, cells[if(record_name = 'REC11', 'CASEID', 'HHID')] AS owner,
           try_cast(regexp_extract(cells[if(record_name = 'REC11', 'V133', 'HV227')], '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS answer
    FROM good_lines
    WHERE chosen AND trim(owner, ' ') <> '' AND owner <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY survey_id, record_name, owner ORDER BY line_no DESC) = 1
)
SELECT survey_id, caseid, bidx, region, weight, took_combination, took_antimalarial, n_b4 AS b4, n_b8 AS b8,
       n_v001 AS v001, n_v012 AS v012, n_v106 AS v106, v133, n_hv009 AS hv009, n_hv025 AS hv025, hv227, n_hv103 AS hv103,
       wealth, longitude, latitude
FROM (SELECT *, left(caseid, -3) AS hhid FROM antimalarial_use_by_child)
JOIN (SELECT *, b16 AS hvidx FROM current_births) USING (survey_id, caseid, bidx)
JOIN current_women USING (survey_id, caseid)
LEFT JOIN (SELECT survey_id, owner AS caseid, answer AS v133 FROM last_lines WHERE record_name = 'REC11') USING (survey_id, caseid)
LEFT JOIN current_households USING (survey_id, hhid)
LEFT JOIN (SELECT survey_id, owner AS hhid, answer AS hv227 FROM last_lines WHERE record_name = 'RECH2') USING (survey_id, hhid)
LEFT JOIN current_members USING (survey_id, hhid, hvidx)
LEFT JOIN coalesce_moved_variable USING (survey_id, hhid)
LEFT JOIN (SELECT *, cluster AS n_v001 FROM cluster_locations WHERE study = 'antimalarial') USING (survey_id, n_v001)
