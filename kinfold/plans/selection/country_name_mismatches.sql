-- uses: code_owners
SELECT DISTINCT survey_id, short_code, country, iso3, short_name,
       coalesce(trim(regexp_replace(lower(country), ' +', ' ', 'g'), ' ')
                = trim(regexp_replace(lower(short_name), ' +', ' ', 'g'), ' '), false) AS cosmetic
FROM downloads JOIN code_owners USING (short_code)
WHERE country IS DISTINCT FROM short_name
