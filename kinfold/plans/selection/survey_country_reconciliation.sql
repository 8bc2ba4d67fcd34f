-- uses: code_owners
WITH logged AS (
    SELECT DISTINCT 'survey' AS side, survey_id, short_code, iso3,
           CASE WHEN iso3 IS NULL THEN 'unknown_code' WHEN endemic THEN 'endemic' ELSE 'not_endemic' END AS status
    FROM downloads LEFT JOIN code_owners USING (short_code)
)
FROM logged
UNION ALL
SELECT 'country', NULL, short_code, iso3, if(EXISTS (FROM logged l WHERE l.iso3 = c.iso3), 'used', 'unused')
FROM countries c
