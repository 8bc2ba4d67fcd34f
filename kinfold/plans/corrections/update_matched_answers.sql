-- uses: corrected_answers
SELECT row_id, survey_id, caseid, hidx, if(matched, new_h22, h22) AS h22, if(matched, new_h31, h31) AS h31, h31b, matched
FROM corrected_answers
