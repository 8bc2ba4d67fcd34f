-- uses: split_lines, file_headers
SELECT survey_id, path, line_no, line,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason,
       len(header)::INTEGER AS expected_fields,
       CASE WHEN starts_with(reason, 'too_') THEN len(fields)::INTEGER END AS found_fields
FROM split_lines JOIN file_headers USING (survey_id, path)
WHERE reason IS NOT NULL
