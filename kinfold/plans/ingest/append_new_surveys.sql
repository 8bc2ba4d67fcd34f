-- uses: good_lines
SELECT 'table' AS origin, row_id, survey_id, caseid, bidx, b3, b4, b5, b8, b16, loaded_at FROM births
UNION ALL
SELECT 'file', NULL, survey_id, nullif(cells['CASEID'], ''), nullif(cells['BIDX'], ''), nullif(cells['B3'], ''),
       nullif(cells['B4'], ''), nullif(cells['B5'], ''), nullif(cells['B8'], ''), nullif(cells['B16'], ''), NULL
FROM good_lines
WHERE chosen AND record_name = 'REC21' AND survey_id NOT IN (SELECT survey_id FROM births)
