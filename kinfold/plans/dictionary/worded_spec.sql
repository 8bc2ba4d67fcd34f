-- Every dictionary row with its folded label, null if that is empty.
SELECT *, nullif(trim(regexp_replace(lower(label), ' +', ' ', 'g'), ' '), '') AS wording FROM record_spec
