-- uses: chosen_files, good_lines
SELECT survey_id, f.record_name, count(line_no) AS good_lines,
       coalesce(bool_or(cells[one] <> 'N/A' OR cells[other] <> 'N/A'), false) AS has_data
FROM chosen_files f
JOIN (
    VALUES ('RECH2', 'HV227', 'HV270'), ('RECH3', 'HV270', 'SH02'), ('REC11', 'V157', 'V157'),
           ('REC41', 'M19', 'M19'), ('RECML', 'ML0', 'ML0')
) wanted(record_name, one, other) USING (record_name)
LEFT JOIN good_lines USING (survey_id, path)
GROUP BY ALL
