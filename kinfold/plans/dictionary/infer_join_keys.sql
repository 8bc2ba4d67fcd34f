WITH declared AS (
    SELECT record_name, var_name, row_number() OVER (PARTITION BY record_name ORDER BY min(row_id)) AS key_position,
           if(contains(var_name, 'IDX'), 2, first(len ORDER BY row_id)) AS width
    FROM record_spec
    WHERE item_type IN ('IdItem', 'JoinableItem')
    GROUP BY record_name, var_name
)
SELECT record_name, var_name, key_position::INTEGER AS key_position, width FROM declared
UNION ALL
SELECT record_name, 'V003', (count(*) + 1)::INTEGER, 3
FROM declared
WHERE record_name = 'REC01'
GROUP BY record_name
HAVING NOT bool_or(var_name = 'V003')
