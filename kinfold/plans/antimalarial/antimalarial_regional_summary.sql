-- uses: antimalarial_use_by_child
SELECT survey_id, region, count(*) AS children, sum(weight) AS fever_count,
       sum(weight * took_antimalarial) AS antimalarial_count, sum(weight * took_combination) AS combination_count,
       antimalarial_count / nullif(fever_count, 0) AS antimalarial_prop,
       combination_count / nullif(fever_count, 0) AS combination_prop,
       sum(weight * took_antimalarial * took_combination) / nullif(antimalarial_count, 0) AS combination_share
FROM antimalarial_use_by_child
GROUP BY survey_id, region
