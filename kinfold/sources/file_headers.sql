-- Every raw file with its record type and header.
-- uses: split_lines
SELECT survey_id, path,
       CASE WHEN regexp_matches(path, '\.[^.]*\.[cC][sS][vV]$') THEN split_part(path, '.', -2) END AS record_name,
       any_value(fields) FILTER (line_no = 1) AS header
FROM split_lines
GROUP BY survey_id, path
