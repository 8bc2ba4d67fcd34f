-- uses: judgements, keyword_guesses
SELECT target, guess, CASE judged WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'Open' END AS verdict, count(*) AS questions,
       count(*) / sum(count(*)) OVER (PARTITION BY target, guess) AS share
FROM (
    SELECT unnest(['full', 'any']) AS target, unnest(guesses) AS guess, unnest([n_full, n_any]) AS judged
    FROM judgements j JOIN keyword_guesses g ON g.label IS NOT DISTINCT FROM j.label
    WHERE sheet = 'reviewed'
)
GROUP BY target, guess, verdict
