-- uses: good_lines
WITH last_lines AS (
    SELECT survey_id, record_name, cells['HHID'] AS hhid,
           try_cast(regexp_extract(cells['HV270'], '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS wealth
    FROM good_lines
    WHERE chosen AND trim(hhid, ' ') <> '' AND hhid <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY survey_id, record_name, hhid ORDER BY line_no DESC) = 1
)
SELECT survey_id, hhid, coalesce(a.wealth, b.wealth) AS wealth,
       CASE WHEN a.wealth IS NOT NULL THEN 'RECH2' WHEN b.wealth IS NOT NULL THEN 'RECH3' END AS source_record,
       coalesce(a.wealth <> b.wealth, false) AS conflict
FROM (FROM last_lines WHERE record_name = 'RECH2') a
FULL JOIN (FROM last_lines WHERE record_name = 'RECH3') b USING (survey_id, hhid)
