-- The latest birth of each usable key, with the number of each cell as n_<column>.
SELECT *, try_cast(regexp_extract(COLUMNS('^b(idx|[0-9]+)$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS "n_\0"
FROM births
WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(bidx, ' ') <> '' AND bidx <> 'N/A'
QUALIFY row_number() OVER (PARTITION BY survey_id, caseid, bidx ORDER BY row_id DESC) = 1
