-- Solves the normal equations of the standardised predictors a, b and c by Cramer's rule.
-- uses: national_with_indicators, indicator_observations
WITH training AS (
    SELECT iso3, ln(gdppercap) AS a, urbanpop AS b, dpt AS c, fever_any_treat_prop AS y
    FROM national_with_indicators
    WHERE gdppercap > 0 AND urbanpop IS NOT NULL AND dpt IS NOT NULL AND fever_any_treat_prop IS NOT NULL
),
moments AS (
    SELECT count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
           stddev_pop(a) AS sa, stddev_pop(b) AS sb, stddev_pop(c) AS sc,
           corr(a, b) AS ab, corr(a, c) AS ac, corr(b, c) AS bc,
           covar_pop(a, y) / sa AS ya, covar_pop(b, y) / sb AS yb, covar_pop(c, y) / sc AS yc,
           1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS det
    FROM training
),
latest AS (
    SELECT country_code AS iso3, arg_max(value, year) FILTER (indicator = 'GDPpercap') AS income,
           arg_max(value, year) FILTER (indicator = 'UrbanPop') AS b, arg_max(value, year) FILTER (indicator = 'DPT') AS c
    FROM indicator_observations GROUP BY country_code
)
SELECT iso3, iso3 IN (SELECT iso3 FROM training) AS surveyed, n AS training_surveys,
       CASE WHEN n > 3 AND sa * sb * sc > 0 AND det > 1e-12 AND income > 0 AND b + c IS NOT NULL THEN least(1, greatest(0,
           my + ((ln(income) - ma) / sa * (ya * (1 - bc * bc) + yb * (ac * bc - ab) + yc * (ab * bc - ac))
                 + (b - mb) / sb * (ya * (ac * bc - ab) + yb * (1 - ac * ac) + yc * (ab * ac - bc))
                 + (c - mc) / sc * (ya * (ab * bc - ac) + yb * (ab * ac - bc) + yc * (1 - ab * ab))) / det
       )) END AS predicted_prop
FROM moments, countries LEFT JOIN latest USING (iso3)
WHERE endemic
