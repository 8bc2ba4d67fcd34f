-- uses: good_lines
WITH lines AS (
    SELECT survey_id, record_name, cells, cells['CASEID'] AS caseid, cells['HHID'] AS hhid,
           cells[CASE record_name WHEN 'REC21' THEN 'BIDX' WHEN 'REC41' THEN 'MIDX' ELSE 'HIDX' END] AS idx
    FROM good_lines WHERE chosen
),
of_women AS (SELECT * FROM lines WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A'),
of_children AS (SELECT * FROM of_women WHERE trim(idx, ' ') <> '' AND idx <> 'N/A'),
of_households AS (SELECT * FROM lines WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A')
SELECT b.survey_id,
       coalesce(b.cells['CASEID'], 'N/A') AS rec21_caseid,
       coalesce(b.cells['BIDX'], 'N/A') AS rec21_bidx,
       coalesce(b.cells['B4'], 'N/A') AS rec21_b4,
       coalesce(b.cells['B5'], 'N/A') AS rec21_b5,
       coalesce(b.cells['B7'], 'N/A') AS rec21_b7,
       if(w.cells IS NULL, 'None', coalesce(w.cells['V005'], 'N/A')) AS rec01_v005,
       if(w.cells IS NULL, 'None', coalesce(w.cells['V024'], 'N/A')) AS rec01_v024,
       if(m.cells IS NULL, 'None', coalesce(m.cells['M15'], 'N/A')) AS rec41_m15,
       if(m.cells IS NULL, 'None', coalesce(m.cells['M19'], 'N/A')) AS rec41_m19,
       if(h.cells IS NULL, 'None', coalesce(h.cells['H22'], 'N/A')) AS rec43_h22,
       if(h.cells IS NULL, 'None', coalesce(h.cells['H31C'], 'N/A')) AS rec43_h31c,
       if(h2.cells IS NULL, 'None', coalesce(h2.cells['HV206'], 'N/A')) AS rech2_hv206,
       if(h2.cells IS NULL, 'None', coalesce(h2.cells['HV270'], 'N/A')) AS rech2_hv270,
       if(h3.cells IS NULL, 'None', coalesce(h3.cells['HV270'], 'N/A')) AS rech3_hv270
FROM (FROM lines WHERE record_name = 'REC21') b
LEFT JOIN (FROM of_women WHERE record_name = 'REC01') w ON w.survey_id = b.survey_id AND w.caseid = b.caseid
LEFT JOIN (FROM of_children WHERE record_name = 'REC41') m
       ON m.survey_id = b.survey_id AND m.caseid = b.caseid AND m.idx = b.idx
LEFT JOIN (FROM of_children WHERE record_name = 'REC43') h
       ON h.survey_id = b.survey_id AND h.caseid = b.caseid AND h.idx = b.idx
LEFT JOIN (FROM of_households WHERE record_name = 'RECH2') h2
       ON h2.survey_id = b.survey_id AND h2.hhid = left(b.caseid, -3)
LEFT JOIN (FROM of_households WHERE record_name = 'RECH3') h3
       ON h3.survey_id = b.survey_id AND h3.hhid = left(b.caseid, -3)
