-- uses: national_fever_summary, survey_indicators
SELECT country, survey_id, short_code, iso3, year_to, n.* EXCLUDE (survey_id),
       i.* EXCLUDE (country, survey_id, short_code, iso3, year_to)
FROM national_fever_summary n JOIN survey_indicators i USING (survey_id)
