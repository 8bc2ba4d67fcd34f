-- uses: listed_files
SELECT survey_id, d.file_name, count(DISTINCT row_id) AS attempts,
       CASE WHEN bool_or(path IS NOT NULL AND coalesce(size_bytes, 1) <> 0) THEN 'present'
            WHEN count(path) > 0 THEN 'empty'
            WHEN count(output_path) > 0 THEN 'missing'
            ELSE 'failed' END AS status,
       max(fetched_at) AS last_fetched_at
FROM downloads d
LEFT JOIN listed_files
       ON lower_path = translate(output_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY survey_id, d.file_name
