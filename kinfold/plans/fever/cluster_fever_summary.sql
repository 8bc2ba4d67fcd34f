-- uses: child_fever_outcomes
SELECT survey_id, cluster, count(*) AS children, sum(young)::BIGINT AS young_children, sum(is_case)::BIGINT AS cases,
       sum(full_treat)::BIGINT AS full_treated, sum(any_treat)::BIGINT AS any_treated,
       sum(weight * is_case) AS fever_count, sum(weight * full_treat) AS full_treat_count,
       sum(weight * any_treat) AS any_treat_count
FROM child_fever_outcomes
GROUP BY survey_id, cluster
