-- uses: national_with_indicators
WITH points AS (
    SELECT indicator, x, unnest(['full', 'any']) AS outcome, unnest([fever_full_treat_prop, fever_any_treat_prop]) AS y
    FROM (FROM national_with_indicators UNION ALL BY NAME SELECT NULL AS survey_id)
    UNPIVOT INCLUDE NULLS (
        x FOR indicator IN (electricity, gdp, gdpgrowth, gdppercap, gnipercap, healthexpercap, healthexpub, healthextotal,
                            literacy, pregwomencare, primarycomplete, ruralpop, urbanpop, commhlthwrkrs, dpt, nursemidwives)
    )
),
fits AS (
    SELECT indicator, outcome, count(x + y) AS surveys,
           CASE WHEN surveys >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
                THEN {correlation: corr(y, x), slope: regr_slope(y, x), intercept: regr_intercept(y, x)} END AS fit
    FROM points GROUP BY indicator, outcome
)
SELECT indicator, outcome, surveys, fit.* FROM fits
