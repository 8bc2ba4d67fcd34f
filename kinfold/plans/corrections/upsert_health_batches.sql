WITH delivered AS (
    SELECT DISTINCT row_id, survey_id, caseid, hidx, batch, list_value(*COLUMNS('^h[0-9]+[a-z]?$')) AS answers,
           coalesce(trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A', false) AS usable
    FROM child_health
),
winners AS (
    SELECT row_id, lag(answers) OVER (PARTITION BY survey_id, caseid, hidx ORDER BY batch) AS stored, true AS won
    FROM (
        FROM delivered WHERE usable
        QUALIFY row_id = max(row_id) OVER (PARTITION BY survey_id, caseid, hidx, batch)
    )
)
SELECT survey_id, batch, count(*) FILTER (NOT usable) AS rejected, count(*) FILTER (usable AND won IS NULL) AS superseded,
       count(*) FILTER (won AND stored IS NULL) AS inserted,
       count(*) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM answers) AS updated,
       count(*) FILTER (stored IS NOT DISTINCT FROM answers) AS unchanged,
       sum(inserted) OVER (PARTITION BY survey_id ORDER BY batch)::BIGINT AS stored_rows
FROM delivered LEFT JOIN winners USING (row_id)
GROUP BY survey_id, batch
