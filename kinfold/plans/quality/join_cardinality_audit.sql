WITH matches AS (
    SELECT b.survey_id, b.row_id, 'women' AS right_table, count(r.row_id) AS n
    FROM births b LEFT JOIN (FROM women WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A') r USING (survey_id, caseid)
    GROUP BY ALL
    UNION ALL
    SELECT b.survey_id, b.row_id, 'child_health', count(r.row_id)
    FROM births b
    LEFT JOIN (FROM child_health WHERE trim(caseid, ' ') <> '' AND caseid <> 'N/A' AND trim(hidx, ' ') <> '' AND hidx <> 'N/A') r
           ON r.survey_id = b.survey_id AND r.caseid = b.caseid AND hidx = bidx
    GROUP BY ALL
    UNION ALL
    SELECT b.survey_id, b.row_id, 'households', count(r.row_id)
    FROM births b
    LEFT JOIN (FROM households WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A') r
           ON r.survey_id = b.survey_id AND hhid = left(caseid, -3)
    GROUP BY ALL
    UNION ALL
    SELECT b.survey_id, b.row_id, 'members', count(r.row_id)
    FROM births b
    LEFT JOIN (FROM members WHERE trim(hhid, ' ') <> '' AND hhid <> 'N/A') r
           ON r.survey_id = b.survey_id AND hhid = left(caseid, -3)
    GROUP BY ALL
)
SELECT survey_id, right_table, count(*) AS master_rows, count(*) FILTER (n = 0) AS unmatched_rows,
       count(*) FILTER (n > 1) AS multiplied_rows, max(n) AS max_matches, sum(greatest(n, 1))::BIGINT AS joined_rows,
       max(n) > 1 AS one_to_many
FROM matches
GROUP BY survey_id, right_table
