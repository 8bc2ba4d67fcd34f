SELECT row_id, list_index, survey_id, record_name, var_name, entry.code,
       try_cast(regexp_extract(entry.code, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS code_number, entry.meaning,
       code_number IS NOT NULL AND row_number() OVER (PARTITION BY row_id, code_number ORDER BY list_index) > 1 AS repeated
FROM (
    SELECT *, unnest(value_labels) AS entry, (generate_subscripts(value_labels, 1) - 1)::INTEGER AS list_index
    FROM record_spec
)
