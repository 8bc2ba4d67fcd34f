-- Scales every woman in 40 steps, by region and by residence in turn.
-- uses: current_women, current_households
WITH RECURSIVE homes AS (
    SELECT survey_id, n_hv024 AS region, n_hv025 AS residence, n_hv005 / sum(n_hv005) OVER (PARTITION BY survey_id) AS share
    FROM current_households WHERE n_hv005 > 0 AND n_hv024 IS NOT NULL AND n_hv025 IS NOT NULL
),
weighted AS (
    SELECT survey_id, caseid, n_v024 AS region, n_v025 AS residence, n_v005 / 1e6 AS weight,
           sum(n_v005) OVER (PARTITION BY survey_id) / 1e6 AS total
    FROM current_women WHERE n_v005 > 0 AND n_v024 IS NOT NULL AND n_v025 IS NOT NULL
),
steps(step, survey_id, caseid, weight, levels, targets, raked) AS (
    SELECT 0, survey_id, caseid, weight, [region, residence], [by_region * total, by_residence * total], weight
    FROM weighted
    LEFT JOIN (SELECT survey_id, region, sum(share) AS by_region FROM homes GROUP BY ALL) USING (survey_id, region)
    LEFT JOIN (SELECT survey_id, residence, sum(share) AS by_residence FROM homes GROUP BY ALL) USING (survey_id, residence)
    UNION ALL
    SELECT step + 1, survey_id, caseid, weight, levels, targets,
           raked * coalesce(targets[step % 2 + 1] / sum(raked) OVER (PARTITION BY survey_id, levels[step % 2 + 1]), 1)
    FROM steps WHERE step < 40
)
SELECT survey_id, caseid, weight, raked AS raked_weight FROM steps WHERE step = 40
