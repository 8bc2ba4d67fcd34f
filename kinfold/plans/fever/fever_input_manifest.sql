-- uses: listed_files, fever_data_availability
SELECT f.path AS source_path, file_code, 1 - has_fever_data AS use_ari,
       coalesce((
           SELECT min(s.path) FROM listed_files s
           WHERE ends_with(s.lower_path, '.shp') AND s.folder = '/data/downloads/' || split_part(file_code, '.', 1) || '/'
       ), 'N/A') AS shapefile,
       '/data/tables/' || file_code || '.REC01.CSV' AS rec01_path,
       '/data/tables/' || file_code || '.REC21.CSV' AS rec21_path,
       '/data/tables/' || file_code || '.REC43.CSV' AS rec43_path,
       '/data/specs/' || file_code || '.FlatRecordSpec.csv' AS spec_path, 5 AS max_age
FROM (SELECT *, nullif(regexp_extract(file_name, '^[0-9]+\.[A-Za-z0-9_]+'), '') AS file_code FROM listed_files) f
JOIN fever_data_availability USING (file_code)
WHERE f.folder = '/data/tables/' AND ends_with(f.lower_path, 'rec43.csv')
  AND file_code IN (SELECT file_code FROM flag_sheets WHERE sheet = 'reviewed')
QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY survey_id) = 1
