-- Each survey's six-character code.
SELECT survey_id, code
FROM (SELECT survey_id, upper(regexp_extract(arg_min(file_code, row_id), '(?s)\.(.*)', 1)) AS code FROM record_spec GROUP BY ALL)
WHERE length(code) = 6
