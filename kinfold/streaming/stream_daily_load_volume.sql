SELECT survey_id, to_timestamp(floor(epoch(loaded_at) / 86400) * 86400) AS day_start, count(*) AS received,
       count(DISTINCT row_id) AS distinct_rows, count(DISTINCT row_id) FILTER (batch > 0) AS corrections,
       distinct_rows - count(DISTINCT row_id) FILTER (
           trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A'
       ) AS unusable
FROM child_health
GROUP BY survey_id, day_start
