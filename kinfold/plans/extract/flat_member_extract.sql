-- uses: current_members, current_households, current_women
SELECT m.survey_id, m.hhid AS rech1_hhid, hvidx AS rech1_hvidx, hv101 AS rech1_hv101, hv104 AS rech1_hv104,
       hv105 AS rech1_hv105, caseid AS rec01_caseid, v012 AS rec01_v012, v106 AS rec01_v106,
       hv005 AS rech0_hv005, hv024 AS rech0_hv024, hv025 AS rech0_hv025
FROM current_members m
LEFT JOIN current_households h ON h.survey_id = m.survey_id AND h.hhid = m.hhid
LEFT JOIN current_women w ON w.survey_id = m.survey_id AND left(w.caseid, -3) = m.hhid AND w.v003 = m.hvidx
QUALIFY row_number() OVER (PARTITION BY m.row_id ORDER BY w.row_id DESC) = 1
