-- uses: listed_files
WITH arrivals AS (
    SELECT split_part(file_name, '.', 1) || '.' || split_part(file_name, '.', 2) AS file_code,
           split_part(lower_path, '.', -2) AS input, min(modified_at) AS arrival
    FROM listed_files
    WHERE size_bytes > 0 AND regexp_matches(lower_path, '(^|/)[0-9]+\.[a-z0-9_]+\.(flatrecordspec|rec01|rec21|rec43)\.csv$')
    GROUP BY ALL
)
SELECT file_code,
       [name FOR name IN ['FlatRecordSpec', 'REC01', 'REC21', 'REC43'] IF NOT list_contains(inputs, lower(name))] AS missing_inputs,
       first_seen_at, if(len(inputs) = 4, last_seen_at, NULL) AS ready_at
FROM (
    SELECT file_code, list(input) AS inputs, min(arrival) AS first_seen_at, max(arrival) AS last_seen_at
    FROM arrivals GROUP BY file_code
)
