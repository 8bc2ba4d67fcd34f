-- The latest household of each usable key, with the number of each cell as n_<column>.
SELECT *, try_cast(regexp_extract(COLUMNS('^hv[0-9]+$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS "n_\0"
FROM households
WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A'
QUALIFY row_number() OVER (PARTITION BY survey_id, hhid ORDER BY row_id DESC) = 1
