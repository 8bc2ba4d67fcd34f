-- uses: current_births, current_women
WITH bands AS (
    SELECT survey_id, b, count(*) AS kept,
           sum(if(n_b5 = 0 AND n_b7 < b, n_v005, 0)) FILTER (elapsed >= b AND (n_b5 = 1 OR n_b7 >= a))
               / nullif(sum(n_v005) FILTER (elapsed >= b AND (n_b5 = 1 OR n_b7 >= a)), 0) AS q
    FROM (
        SELECT survey_id, n_b5, n_b7, n_v005, n_v008 - n_b3 AS elapsed
        FROM current_births JOIN current_women USING (survey_id, caseid)
    ), (VALUES (0, 1), (1, 12), (12, 24), (24, 36), (36, 48), (48, 60)) limits(a, b)
    WHERE n_v005 IS NOT NULL AND elapsed BETWEEN 0 AND 119 AND (n_b5 = 1 OR (n_b5 = 0 AND n_b7 IS NOT NULL))
    GROUP BY survey_id, b
),
rates AS (
    SELECT *, if(bool_and(q IS NOT NULL) OVER so_far, 1000 * (1 - product(1 - q) OVER so_far), NULL) AS rate
    FROM bands WINDOW so_far AS (PARTITION BY survey_id ORDER BY b)
)
SELECT survey_id, max(kept) AS births, max(rate) FILTER (b = 1) AS neonatal, max(rate) FILTER (b = 12) AS infant,
       max(rate) FILTER (b = 60) AS under_five
FROM rates
GROUP BY survey_id
