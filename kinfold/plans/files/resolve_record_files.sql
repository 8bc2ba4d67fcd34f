-- uses: listed_files
WITH wanted AS (
    SELECT survey_id, unnest(['REC01', 'REC21', 'REC41', 'REC43', 'RECH2', 'RECH3']) AS record_name
    FROM (SELECT DISTINCT survey_id FROM downloads)
),
found AS (
    SELECT survey_id, record_name, path
    FROM wanted JOIN listed_files ON split_part(file_name, '.', 1) = survey_id::VARCHAR
    WHERE regexp_full_match(lower_path, '/data/(tables|updates)/[^/]*')
      AND len(string_split(file_name, '.')) >= 4 AND ends_with(lower_path, '.' || lower(record_name) || '.csv')
    QUALIFY rank() OVER (PARTITION BY survey_id, record_name ORDER BY starts_with(lower_path, '/data/updates/')) = 1
)
SELECT survey_id, record_name, CASE count(path) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       count(path) AS hits, CASE count(path) WHEN 1 THEN min(path) END AS path
FROM wanted LEFT JOIN found USING (survey_id, record_name)
GROUP BY survey_id, record_name
