-- The latest health record of each usable key.
-- uses: numbered_health
SELECT *
FROM numbered_health
WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A'
QUALIFY row_number() OVER (PARTITION BY survey_id, caseid, hidx ORDER BY row_id DESC) = 1
