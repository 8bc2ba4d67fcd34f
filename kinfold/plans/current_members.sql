-- The latest roster line of each usable key, with the number of each cell as n_<column>.
SELECT *, try_cast(regexp_extract(COLUMNS('^hv[0-9]+$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS "n_\0"
FROM members
WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A' AND trim(hvidx, ' ') <> '' AND hvidx <> 'N/A'
QUALIFY row_number() OVER (PARTITION BY survey_id, hhid, hvidx ORDER BY row_id DESC) = 1
