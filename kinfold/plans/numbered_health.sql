-- Every health record, with the number of each answer as n_<column> and the two case tests.
SELECT *, n_h22 = 1 AS fever,
       n_h31 BETWEEN 1 AND 7 AND (n_h31b BETWEEN 1 AND 7 OR n_h31c BETWEEN 1 AND 7) AS ari
FROM (
    SELECT *, try_cast(regexp_extract(COLUMNS('^h[0-9]+[a-z]?$'), '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS "n_\0"
    FROM child_health
)
