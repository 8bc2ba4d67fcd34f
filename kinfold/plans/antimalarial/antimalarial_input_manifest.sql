-- uses: listed_files
WITH surveys AS (
    SELECT path, upper(file_name)[1:6] AS code FROM listed_files
    WHERE folder = '/data/named/' AND ends_with(lower_path, 'rec43.csv')
),
shapes AS (
    SELECT upper(left(file_name, -4)) AS name FROM listed_files WHERE ends_with(lower_path, '.shp') AND length(name) >= 6
),
closest AS (
    SELECT path, name, abs(unicode(code[6]) - unicode(name[6])) AS distance
    FROM surveys JOIN shapes ON code[1:2] = name[1:2] AND code[5] = name[5]
    WHERE distance < 8
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY distance, name) = 1
)
SELECT path AS source_path, code AS survey_code, coalesce(name, 'N/A') AS gps_name,
       CASE WHEN distance = 0 THEN 'exact' WHEN distance > 0 THEN 'nearest' ELSE 'none' END AS match_kind,
       distance AS version_distance,
       '/data/named/' || code || '.REC01.csv' AS rec01_path, '/data/named/' || code || '.REC21.csv' AS rec21_path,
       '/data/named/' || code || '.REC43.csv' AS rec43_path, '/data/named/' || code || '.RECML.csv' AS recml_path,
       '/data/specs/' || code || '.FlatRecordSpec.csv' AS spec_path, 5 AS max_age, 0 AS use_ari
FROM surveys LEFT JOIN closest USING (path)
