-- One row per current health record and source of care at which care was sought.
-- uses: current_health
SELECT survey_id, caseid, hidx AS bidx, upper(name[3:]) AS var_name
FROM (SELECT survey_id, caseid, hidx, COLUMNS('^n_h32[a-z]$') FROM current_health)
UNPIVOT (answer FOR name IN (COLUMNS('^n_h32[a-z]$')))
WHERE answer = 1
