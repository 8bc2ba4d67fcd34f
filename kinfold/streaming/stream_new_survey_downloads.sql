-- uses: code_owners
SELECT DISTINCT survey_id, country, short_code, survey_years, info_url, data_url, iso3
FROM downloads JOIN code_owners USING (short_code)
WHERE endemic
