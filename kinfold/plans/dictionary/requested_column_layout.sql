SELECT row_number() OVER (ORDER BY record_name <> 'REC21', record_name, key_row NULLS LAST, var_name)::INTEGER AS position,
       record_name, var_name, record_name || '_' || var_name AS column_name, key_row IS NOT NULL AS is_key, width
FROM (
    SELECT record_name, var_name, min(row_id) FILTER (item_type IN ('IdItem', 'JoinableItem')) AS key_row,
           first(len ORDER BY row_id) AS width
    FROM record_spec WHERE record_name <> 'RECH1' GROUP BY ALL
)
