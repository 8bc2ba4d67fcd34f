-- uses: nearest_observations
SELECT COLUMNS('^(.*?)(_value)?$') AS "\1"
FROM (
    SELECT country, survey_id, year_to, short_code, iso3, lower(indicator) AS name, value, year
    FROM nearest_observations
    WHERE indicator IN ('Electricity', 'GDP', 'GDPGrowth', 'GDPpercap', 'GNIpercap', 'HealthExpercap', 'HealthExPub',
                        'HealthExTotal', 'Literacy', 'PregWomenCare', 'PrimaryComplete', 'RuralPop', 'UrbanPop',
                        'CommHlthWrkrs', 'DPT', 'NurseMidwives')
)
PIVOT (
    max(value) AS value, max(year) AS year_used
    FOR name IN ('electricity', 'gdp', 'gdpgrowth', 'gdppercap', 'gnipercap', 'healthexpercap', 'healthexpub',
                 'healthextotal', 'literacy', 'pregwomencare', 'primarycomplete', 'ruralpop', 'urbanpop',
                 'commhlthwrkrs', 'dpt', 'nursemidwives')
)
