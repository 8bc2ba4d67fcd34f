-- uses: eligible_surveys
SELECT country, file_code, survey_years, try_cast(regexp_extract(survey_years, '^[0-9]+') AS INTEGER) AS start_year,
       survey_id, short_code
FROM eligible_surveys
WHERE length(regexp_extract(survey_years, '^[0-9]+')) BETWEEN 1 AND 9
QUALIFY row_number() OVER (PARTITION BY country ORDER BY start_year DESC, survey_id DESC, survey_years, short_code) = 1
