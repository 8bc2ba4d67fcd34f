-- Every raw line with its unquoted fields, which are null if the line is not valid CSV.
SELECT survey_id, path, line_no, line,
       CASE WHEN regexp_full_match(body, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (
    SELECT *, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS body
    FROM record_lines
)
