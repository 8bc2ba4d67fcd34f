-- uses: current_households, current_women, current_births
WITH histories AS (
    SELECT survey_id, caseid,
           list({bidx: bidx, born: n_b3, sex: n_b4, alive: n_b5} ORDER BY n_bidx NULLS LAST, bidx) AS history
    FROM current_births GROUP BY ALL
),
residents AS (
    SELECT survey_id, left(caseid, -3) AS hhid,
           list({caseid: caseid, age: n_v012, births: coalesce(history, [])} ORDER BY caseid) AS interviewed
    FROM current_women LEFT JOIN histories USING (survey_id, caseid) GROUP BY ALL
)
SELECT survey_id, hhid, n_hv024 AS region, coalesce(interviewed, []) AS women
FROM current_households LEFT JOIN residents USING (survey_id, hhid)
