-- uses: indicator_observations
WITH around AS (
    SELECT indicator, country_code, wanted::INTEGER AS wanted,
           first({year: year, value: value} ORDER BY abs(year - wanted), year) AS nearest,
           max({year: year, value: value}) FILTER (year <= wanted) AS a,
           min({year: year, value: value}) FILTER (year >= wanted) AS b
    FROM indicator_observations, range(1960, 2015) years(wanted)
    GROUP BY indicator, country_code, years.wanted
)
SELECT indicator, country_code, wanted AS year, nearest.year AS year_used, nearest.value AS nearest_value,
       CASE WHEN a.year = wanted THEN a.value WHEN abs(on_line) < 1e-9 THEN 0 ELSE on_line END AS linear_value
FROM (SELECT *, a.value + (b.value - a.value) * (wanted - a.year) / nullif(b.year - a.year, 0) AS on_line FROM around)
