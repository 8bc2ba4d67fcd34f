-- The latest interview of each usable key, with the number of each cell as n_<column>.
SELECT *, try_cast(regexp_extract(COLUMNS('^v[0-9]+$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS "n_\0"
FROM women
WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A'
QUALIFY row_number() OVER (PARTITION BY survey_id, caseid ORDER BY row_id DESC) = 1
