-- uses: good_lines
SELECT survey_id, line_no, coalesce(cells['HHID'], 'N/A') AS hhid, coalesce(cells['HV270'], 'N/A') AS hv270,
       coalesce(cells['SH01'], 'N/A') AS sh01, coalesce(cells['SH02'], 'N/A') AS sh02,
       coalesce(cells['SHNOTE'], 'N/A') AS shnote
FROM good_lines
WHERE chosen AND record_name = 'RECH3'
