-- uses: regional_fever_summary, child_fever_outcomes, numbered_health
WITH first_delivery AS (
    SELECT survey_id, caseid, hidx AS bidx, if(bool_or(fever) OVER (PARTITION BY survey_id), fever, ari) AS ill
    FROM numbered_health WHERE batch = 0
    QUALIFY row_number() OVER (PARTITION BY survey_id, caseid, hidx ORDER BY row_id DESC) = 1
),
first_stored AS (
    SELECT survey_id, region, sum(if(young = 1 AND ill, weight, 0)) AS previous_fever_count
    FROM child_fever_outcomes LEFT JOIN first_delivery USING (survey_id, caseid, bidx) GROUP BY ALL
)
SELECT r.survey_id, r.region, total_young, fever_count, full_treat_count, any_treat_count, previous_fever_count,
       r.survey_id IN (SELECT survey_id FROM child_health WHERE batch <> 0) AS refreshed
FROM regional_fever_summary r
JOIN first_stored f ON f.survey_id = r.survey_id AND f.region IS NOT DISTINCT FROM r.region
