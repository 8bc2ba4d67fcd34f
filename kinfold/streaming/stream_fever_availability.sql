-- uses: numbered_health
SELECT survey_id, max(if(fever, 1, 0)) AS has_fever_data, max(if(ari, 1, 0)) AS has_ari_data, 1 - has_fever_data AS use_ari,
       min(loaded_at) FILTER (fever) AS first_fever_at, max(loaded_at) AS last_loaded_at
FROM numbered_health
GROUP BY survey_id
