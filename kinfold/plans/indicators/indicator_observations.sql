SELECT regexp_replace(file_name, '\.csv$', '') AS indicator, country_code, name[2:]::INTEGER AS year,
       try_cast(cell AS DOUBLE) AS value
FROM indicators UNPIVOT (cell FOR name IN (COLUMNS('^y[0-9]{4}$')))
WHERE line_no > 3 AND country_code IS NOT NULL
  AND regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY indicator, country_code, year ORDER BY line_no, file_name) = 1
