-- uses: antimalarial_input_manifest, listed_files
WITH inputs AS (
    SELECT *, if(input_name = 'FlatRecordSpec', '/data/specs/', '/data/named/') || survey_code || '.' || input_name || '.csv'
              AS input_path
    FROM (SELECT DISTINCT survey_code, gps_name FROM antimalarial_input_manifest),
         unnest(['REC01', 'REC11', 'REC21', 'REC43', 'RECML', 'RECH0', 'RECH1', 'RECH2', 'FlatRecordSpec']) names(input_name)
),
checked AS (
    SELECT *, translate(input_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              IN (SELECT lower_path FROM listed_files) AS present
    FROM inputs
)
SELECT survey_code, input_name, input_path, present, bool_and(present) OVER (PARTITION BY survey_code) AS runnable,
       gps_name, 5 AS max_age, 0 AS use_ari
FROM checked
