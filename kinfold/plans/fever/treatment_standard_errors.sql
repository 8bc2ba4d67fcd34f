-- uses: cluster_fever_summary
WITH rates AS (
    SELECT survey_id, count(*) AS n, sum(any_treat_count) / sum(fever_count) AS p
    FROM cluster_fever_summary GROUP BY survey_id HAVING sum(fever_count) > 0
),
errors AS (
    SELECT survey_id, n, p, sqrt(n / nullif(n - 1, 0) * sum((any_treat_count - p * fever_count) ^ 2)) / sum(fever_count) AS raw
    FROM rates JOIN cluster_fever_summary USING (survey_id) GROUP BY survey_id, n, p
)
SELECT survey_id, n AS clusters, p AS any_treat_prop, if(raw < 1e-9, 0, raw) AS standard_error,
       if(n > 1, greatest(p - 1.96 * standard_error, 0), NULL) AS ci_low,
       if(n > 1, least(p + 1.96 * standard_error, 1), NULL) AS ci_high
FROM errors
