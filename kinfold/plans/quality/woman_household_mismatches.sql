-- uses: current_women, current_households
SELECT w.survey_id, caseid, hhid IS NULL AS no_household, coalesce(n_v001 <> n_hv001, false) AS cluster_differs,
       coalesce(n_v024 <> n_hv024, false) AS region_differs, coalesce(n_v025 <> n_hv025, false) AS residence_differs
FROM current_women w LEFT JOIN current_households h ON h.survey_id = w.survey_id AND hhid = left(caseid, -3)
WHERE no_household OR cluster_differs OR region_differs OR residence_differs
