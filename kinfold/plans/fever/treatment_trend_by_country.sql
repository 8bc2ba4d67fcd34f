-- uses: national_fever_summary, survey_catalog
SELECT survey_id, iso3, year_to, fever_any_treat_prop, lag(survey_id) OVER in_order AS previous_survey_id,
       lag(fever_any_treat_prop) OVER in_order AS previous_prop, year_to - lag(year_to) OVER in_order AS years_between,
       if(abs(fever_any_treat_prop - previous_prop) < 1e-9, 0, fever_any_treat_prop - previous_prop) AS change,
       change / nullif(years_between, 0) AS change_per_year
FROM national_fever_summary JOIN survey_catalog USING (survey_id)
WHERE fever_any_treat_prop IS NOT NULL AND iso3 IS NOT NULL AND year_to IS NOT NULL
WINDOW in_order AS (PARTITION BY iso3 ORDER BY year_to, survey_id)
