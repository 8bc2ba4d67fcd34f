-- uses: good_lines
SELECT survey_id, path, line_no, size_bytes, modified_at, nullif(cells['CASEID'], '') AS caseid,
       nullif(cells['MIDX'], '') AS midx, nullif(cells['M14'], '') AS m14, nullif(cells['M15'], '') AS m15,
       nullif(cells['M19'], '') AS m19
FROM good_lines JOIN file_listing USING (path)
WHERE entry_type = 'file' AND ends_with(lower(path), '.rec41.csv')
