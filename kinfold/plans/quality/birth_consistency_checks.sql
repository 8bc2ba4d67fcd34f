-- uses: current_births, current_women, current_members
SELECT survey_id, caseid, bidx, rule
FROM (
    SELECT b.survey_id, b.caseid, bidx, w.row_id IS NULL AS no_mother, n_b3 > n_v008 AS born_after_visit,
           n_b3 <= n_v008 AND n_b8 <> floor((n_v008 - n_b3) / 12) AS age_mismatch, n_b5 = 1 AND n_b8 IS NULL AS no_age,
           n_b16 > 0 AND m.row_id IS NULL AS not_on_roster, n_b4 <> n_hv104 AS sex_mismatch
    FROM current_births b
    LEFT JOIN current_women w ON w.survey_id = b.survey_id AND w.caseid = b.caseid
    LEFT JOIN current_members m ON m.survey_id = b.survey_id AND hhid = left(b.caseid, -3) AND hvidx = b16
)
UNPIVOT (broken FOR rule IN (no_mother, born_after_visit, age_mismatch, no_age, not_on_roster, sex_mismatch))
WHERE broken
