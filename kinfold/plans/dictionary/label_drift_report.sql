-- DuckDB's levenshtein counts bytes, so the characters of each pair are first renumbered into ASCII.
-- uses: worded_spec
WITH firsts AS (
    SELECT survey_id, var_name, first(wording ORDER BY row_id) AS wording
    FROM worded_spec WHERE var_name IN ('H22', 'H31', 'H31B', 'H31C') GROUP BY ALL
),
usual AS (
    SELECT var_name, wording AS usual_label
    FROM firsts WHERE wording IS NOT NULL GROUP BY var_name, wording
    QUALIFY row_number() OVER (PARTITION BY var_name ORDER BY count(*) DESC, wording) = 1
),
drifted AS (
    SELECT *, list_aggregate(list_distinct(string_split(wording || usual_label, '')), 'string_agg', '') AS alphabet,
           list_aggregate([chr(code::INTEGER) FOR code IN range(1, 128)], 'string_agg', '') AS stand_ins
    FROM firsts JOIN usual USING (var_name) WHERE wording <> usual_label
)
SELECT survey_id, var_name, wording, usual_label,
       levenshtein(translate(wording, alphabet, stand_ins), translate(usual_label, alphabet, stand_ins))::INTEGER AS edit_distance,
       starts_with(wording, 'na -') AS not_asked
FROM drifted
