-- uses: current_health
SELECT survey_id, caseid, hidx,
       CASE WHEN fever AND ari THEN 'fever_and_ari' WHEN fever THEN 'fever' WHEN ari THEN 'ari'
            WHEN n_h22 = 0 THEN 'well' ELSE 'unknown' END AS route,
       CASE WHEN n_h22 = 0 THEN 'no' WHEN n_h22 = 1 THEN 'yes' WHEN n_h22 IN (8, 9) THEN 'unknown' ELSE '' END AS fever_answer
FROM current_health
