-- The guesses, as [full, any], for every label in the dictionaries and the sheets.
SELECT label,
       CASE WHEN regexp_matches(lower(label), 'no treatment|^na -') OR ends_with(label, 'NA') THEN ['No', 'No']
            WHEN regexp_matches(lower(label), 'homeopathic|shop|market|traditional|friend|church|kiosk|religious')
                THEN ['No', '?']
            WHEN regexp_matches(lower(label), 'hospital|government|ngo|welfare') THEN ['Yes', 'Yes']
            ELSE ['?', '?'] END AS guesses
FROM (SELECT label FROM record_spec UNION SELECT label FROM flag_sheets)
