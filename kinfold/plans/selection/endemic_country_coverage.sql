-- uses: eligible_surveys
SELECT iso3, short_name,
       CASE WHEN bool_or(survey_years LIKE '2%') THEN 'Post2000' WHEN count(survey_id) > 0 THEN 'Pre2000' ELSE 'None' END AS coverage,
       count(DISTINCT survey_id) AS surveys
FROM countries LEFT JOIN eligible_surveys USING (iso3)
WHERE endemic
GROUP BY iso3, short_name
