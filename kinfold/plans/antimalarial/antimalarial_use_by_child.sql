-- uses: current_births, current_health, current_women, chosen_files, good_lines, judgements
WITH drug_lines AS (
    SELECT survey_id, cells['CASEID'] AS caseid, cells['IDXML'] AS bidx, cells
    FROM good_lines WHERE chosen AND record_name = 'RECML'
    QUALIFY row_number() OVER (PARTITION BY survey_id, caseid, bidx ORDER BY line_no DESC) = 1
),
answers AS (
    SELECT survey_id, caseid, bidx, n_v024, n_v005, cells, n_full, n_any,
           try_cast(regexp_extract(cells[var_name], '^ *([0-9]{1,9}) *$', 1) AS INTEGER) = 1 AS given
    FROM current_births
    JOIN (SELECT survey_id, caseid, hidx AS bidx FROM current_health WHERE fever) USING (survey_id, caseid, bidx)
    JOIN current_women USING (survey_id, caseid)
    JOIN (FROM judgements WHERE sheet = 'drugs') USING (survey_id)
    LEFT JOIN drug_lines USING (survey_id, caseid, bidx)
    WHERE n_b8 < 5 AND n_v005 IS NOT NULL AND survey_id IN (SELECT survey_id FROM chosen_files WHERE record_name = 'RECML')
)
SELECT survey_id, caseid, bidx, n_v024 AS region, n_v005 / 1e6 AS weight, max(if(cells IS NULL, 0, 1)) AS has_drug_line,
       max(if(given AND n_full = 1, 1, 0)) AS took_combination, max(if(given AND n_any = 1, 1, 0)) AS took_antimalarial
FROM answers
GROUP BY ALL
