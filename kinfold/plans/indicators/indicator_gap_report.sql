-- uses: nearest_observations, indicator_observations, survey_catalog
SELECT indicator, surveys, surveys - count(year) AS no_value, count(*) FILTER (year = year_to) AS same_year,
       count(*) FILTER (year < year_to) AS earlier, count(*) FILTER (year > year_to) AS later,
       count(*) FILTER (abs(year - year_to) > 5) AS over_five_years,
       avg(abs(year - year_to)) AS mean_gap, max(abs(year - year_to)) AS max_gap
FROM (
    SELECT DISTINCT indicator, (SELECT count(*) FROM survey_catalog WHERE iso3 IS NOT NULL AND year_to IS NOT NULL) AS surveys
    FROM indicator_observations
)
LEFT JOIN nearest_observations USING (indicator)
GROUP BY indicator, surveys
