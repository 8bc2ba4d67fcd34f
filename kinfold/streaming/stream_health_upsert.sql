-- uses: current_health
SELECT survey_id, caseid, hidx, row_id, h22, h31, h31b, h31c, batch, loaded_at FROM current_health
