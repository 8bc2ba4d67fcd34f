-- Every row of the sheets, with the numbers of its flags and its folded label, null if that is empty.
SELECT *, try_cast(regexp_extract(full_treat, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS n_full,
       try_cast(regexp_extract(any_treat, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS n_any,
       nullif(trim(regexp_replace(lower(label), ' +', ' ', 'g'), ' '), '') AS wording
FROM flag_sheets
