-- uses: code_owners
SELECT survey_id, country, short_code, iso3, survey_years,
       if(regexp_full_match(period, '[0-9]{4}(-[0-9]{2}|-[0-9]{4})?'), period[1:4]::INTEGER, NULL) AS year_from,
       CASE WHEN year_from IS NULL THEN NULL
            WHEN length(period) = 4 THEN year_from
            WHEN length(period) = 9 THEN period[6:9]::INTEGER
            ELSE (period[1:2] || period[6:7])::INTEGER + if(period[6:7] < period[3:4], 100, 0) END AS year_to
FROM (
    SELECT *, trim(survey_years, ' ') AS period FROM downloads
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY row_id) = 1
)
LEFT JOIN code_owners USING (short_code)
