-- The country that owns each short code.
SELECT * FROM countries QUALIFY iso3 = min(iso3) OVER (PARTITION BY short_code)
