-- uses: corrected_answers
SELECT row_id, survey_id, caseid, hidx, h22, h31, h31b, matched FROM corrected_answers WHERE NOT matched
UNION ALL
SELECT DISTINCT new_row_id, survey_id, caseid, hidx, new_h22, new_h31, NULL, matched FROM corrected_answers WHERE matched
