-- uses: corrected_answers
SELECT row_id, survey_id, caseid, hidx, new_h22 AS h22, new_h31 AS h31, h31b, matched FROM corrected_answers
