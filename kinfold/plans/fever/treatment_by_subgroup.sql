-- uses: child_fever_outcomes, current_women
SELECT survey_id, coalesce(place, 'all') AS residence, coalesce(fifth, 'all') AS wealth, count(*) AS cases,
       sum(weight) AS fever_count, sum(weight * full_treat) / nullif(sum(weight), 0) AS full_treat_prop,
       sum(weight * any_treat) / nullif(sum(weight), 0) AS any_treat_prop
FROM (
    SELECT *, CASE n_v025 WHEN 1 THEN 'town' WHEN 2 THEN 'countryside' ELSE 'unknown' END AS place,
           if(n_v190 BETWEEN 1 AND 5, n_v190::VARCHAR, 'unknown') AS fifth
    FROM child_fever_outcomes JOIN current_women USING (survey_id, caseid) WHERE is_case = 1
)
GROUP BY survey_id, CUBE (place, fifth)
