-- uses: judgements
SELECT wording, target, count(*) FILTER (judged = 1) AS yes_rows, count(*) FILTER (judged = 0) AS no_rows,
       if(yes_rows = no_rows, NULL, (yes_rows > no_rows)::INTEGER) AS majority,
       CASE majority WHEN 1 THEN min(row_id) FILTER (judged = 0) WHEN 0 THEN min(row_id) FILTER (judged = 1) END
           AS first_dissent_row
FROM (
    SELECT row_id, wording, unnest(['full', 'any']) AS target, unnest([n_full, n_any]) AS judged
    FROM judgements WHERE sheet = 'reviewed' AND wording IS NOT NULL
)
GROUP BY wording, target
HAVING yes_rows > 0 AND no_rows > 0
