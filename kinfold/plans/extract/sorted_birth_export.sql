SELECT row_number() OVER (
           ORDER BY survey_id, caseid NULLS LAST,
                    try_cast(regexp_extract(bidx, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) DESC NULLS LAST, row_id
       ) AS position,
       row_id, survey_id, caseid, bidx, b3, b4, b5
FROM births
