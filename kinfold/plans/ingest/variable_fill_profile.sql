-- uses: chosen_files, good_lines
SELECT survey_id, record_name, var_name, count(cell) AS lines,
       count(*) FILTER (trim(cell, ' ') = '') AS blank, count(number) AS numbers,
       count(*) FILTER (trim(cell, ' ') <> '' AND number IS NULL) AS other,
       count(*) FILTER (number = 1) AS ones, min(number) AS min_number, max(number) AS max_number
FROM (
    SELECT survey_id, f.record_name, var_name, cells[var_name] AS cell,
           try_cast(regexp_extract(cell, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS number
    FROM (SELECT *, unnest(list_distinct(header)) AS var_name FROM chosen_files) f
    LEFT JOIN good_lines USING (survey_id, path)
)
GROUP BY ALL
