-- uses: code_owners, fever_data_availability
SELECT file_code, country, survey_years, survey_id, short_code, iso3
FROM (SELECT DISTINCT data_url, info_url, country, short_code, survey_id, survey_years FROM downloads)
JOIN code_owners USING (short_code)
JOIN fever_data_availability USING (survey_id)
WHERE endemic AND has_fever_data + has_ari_data > 0
