-- The only file of each survey and record in the first folder that has any.
-- uses: file_headers
SELECT survey_id, record_name, path, header
FROM (
    SELECT *, CASE WHEN starts_with(path, '/data/tables/') THEN 1 WHEN starts_with(path, '/data/updates/') THEN 2 END AS folder
    FROM file_headers
)
WHERE folder IS NOT NULL AND record_name IS NOT NULL
QUALIFY folder = min(folder) OVER (PARTITION BY survey_id, record_name)
    AND count(*) OVER (PARTITION BY survey_id, record_name, folder) = 1
