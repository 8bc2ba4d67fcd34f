WITH listed AS (
    SELECT survey_id, map_from_entries(list(DISTINCT (record_name || ' ' || var_name, ''))) AS blank
    FROM record_spec GROUP BY survey_id
)
SELECT b.survey_id,
       coalesce(b.caseid, blank['REC21 CASEID'], 'N/A') AS rec21_caseid,
       coalesce(b.bidx, blank['REC21 BIDX'], 'N/A') AS rec21_bidx,
       coalesce(b16, blank['REC21 B16'], 'N/A') AS rec21_b16,
       coalesce(b3, blank['REC21 B3'], 'N/A') AS rec21_b3,
       coalesce(b5, blank['REC21 B5'], 'N/A') AS rec21_b5,
       coalesce(b7, blank['REC21 B7'], 'N/A') AS rec21_b7,
       if(w.row_id IS NULL, 'None', coalesce(v005, blank['REC01 V005'], 'N/A')) AS rec01_v005,
       if(w.row_id IS NULL, 'None', coalesce(v012, blank['REC01 V012'], 'N/A')) AS rec01_v012,
       if(w.row_id IS NULL, 'None', coalesce(v190, blank['REC01 V190'], 'N/A')) AS rec01_v190,
       if(c.row_id IS NULL, 'None', coalesce(h22, blank['REC43 H22'], 'N/A')) AS rec43_h22,
       if(c.row_id IS NULL, 'None', coalesce(h31, blank['REC43 H31'], 'N/A')) AS rec43_h31,
       if(c.row_id IS NULL, 'None', coalesce(h31c, blank['REC43 H31C'], 'N/A')) AS rec43_h31c,
       if(h.row_id IS NULL, 'None', coalesce(hv025, blank['RECH0 HV025'], 'N/A')) AS rech0_hv025,
       if(h.row_id IS NULL, 'None', coalesce(hv040, blank['RECH0 HV040'], 'N/A')) AS rech0_hv040,
       if(m.row_id IS NULL, 'None', coalesce(hv103, blank['RECH1 HV103'], 'N/A')) AS rech1_hv103,
       if(m.row_id IS NULL, 'None', coalesce(hv105, blank['RECH1 HV105'], 'N/A')) AS rech1_hv105
FROM births b
LEFT JOIN listed l ON l.survey_id = b.survey_id
LEFT JOIN (FROM women WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A') w
       ON w.survey_id = b.survey_id AND w.caseid = b.caseid
LEFT JOIN (FROM child_health WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A') c
       ON c.survey_id = b.survey_id AND c.caseid = b.caseid AND c.hidx = b.bidx
LEFT JOIN (FROM households WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A') h
       ON h.survey_id = b.survey_id AND h.hhid = left(b.caseid, -3)
LEFT JOIN (FROM members WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A' AND trim(hvidx, ' ') <> '' AND hvidx <> 'N/A') m
       ON m.survey_id = b.survey_id AND m.hhid = left(b.caseid, -3) AND m.hvidx = b.b16
