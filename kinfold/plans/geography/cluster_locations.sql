-- uses: current_women, listed_files, survey_codes, closest_gps_names
WITH clusters AS (SELECT DISTINCT survey_id, n_v001 AS cluster FROM current_women WHERE n_v001 IS NOT NULL),
surveys AS (SELECT DISTINCT survey_id, '/data/downloads/' || survey_id || '/' AS own FROM clusters),
shapes AS (SELECT path, folder, upper(left(file_name, -4)) AS name FROM listed_files WHERE ends_with(lower_path, '.shp')),
matches AS (
    SELECT 'fever' AS study, survey_id, min(path) AS gps_path, if(gps_path IS NULL, 'none', 'folder') AS match_kind
    FROM surveys LEFT JOIN shapes ON folder = own GROUP BY survey_id
    UNION ALL
    SELECT 'antimalarial', survey_id, coalesce(min(path) FILTER (folder = own), min(path)),
           CASE WHEN distance = 0 THEN 'exact' WHEN distance > 0 THEN 'nearest' ELSE 'none' END
    FROM surveys LEFT JOIN survey_codes USING (survey_id) LEFT JOIN closest_gps_names USING (code) LEFT JOIN shapes USING (name)
    GROUP BY survey_id, distance
),
points AS (
    SELECT path AS gps_path, cluster, longitude, latitude FROM cluster_points
    QUALIFY row_number() OVER (PARTITION BY path, cluster ORDER BY row_id DESC) = 1
        AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (longitude <> 0 OR latitude <> 0)
)
SELECT study, survey_id, clusters.cluster, gps_path, match_kind, longitude, latitude
FROM clusters JOIN matches USING (survey_id) LEFT JOIN points USING (gps_path, cluster)
