-- Compares all pairs of wordings and follows every chain, which only small inputs allow.
-- uses: worded_spec
WITH RECURSIVE wordings AS (
    SELECT wording, count(DISTINCT survey_id) AS surveys, list_distinct(regexp_extract_all(wording, '[\pL\pN]+')) AS words
    FROM worded_spec WHERE starts_with(var_name, 'H32') AND wording IS NOT NULL GROUP BY wording
),
links AS (
    SELECT a.wording, b.wording AS neighbour
    FROM wordings a JOIN wordings b ON abs(len(a.words) - len(b.words)) <= 1
    WHERE len(a.words) > 0 AND len(b.words) > 0 AND (list_has_all(a.words, b.words) OR list_has_all(b.words, a.words))
),
reached(wording, origin) AS (
    SELECT wording, wording FROM wordings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (wording) WHERE origin < neighbour
)
SELECT wording, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size, surveys
FROM wordings JOIN reached USING (wording)
GROUP BY wording, surveys
