SELECT row_id, survey_id, nullif(COLUMNS('^h.*'), '') AS "\0" FROM members
