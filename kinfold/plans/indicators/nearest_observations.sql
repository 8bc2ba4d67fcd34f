-- For each survey with a country and an end year, every indicator's closest observation.
-- uses: indicator_observations, survey_catalog
SELECT *
FROM survey_catalog JOIN indicator_observations ON country_code = iso3
WHERE year_to IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY survey_id, indicator ORDER BY abs(year - year_to), year) = 1
