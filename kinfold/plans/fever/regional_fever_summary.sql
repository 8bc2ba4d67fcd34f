-- uses: child_fever_outcomes
SELECT survey_id, region, sum(weight) AS total_children, sum(weight * young) AS total_young,
       sum(weight * is_case) AS fever_count, sum(weight * full_treat) AS full_treat_count,
       sum(weight * any_treat) AS any_treat_count,
       fever_count / nullif(total_young, 0) AS fever_occurrence_prop,
       full_treat_count / nullif(fever_count, 0) AS fever_full_treat_prop,
       full_treat_count / nullif(total_young, 0) AS young_full_treat_prop,
       any_treat_count / nullif(fever_count, 0) AS fever_any_treat_prop,
       any_treat_count / nullif(total_young, 0) AS young_any_treat_prop
FROM child_fever_outcomes
GROUP BY survey_id, region
