-- Every good line, with its cells by header name; of equal names the last counts.
-- uses: split_lines, file_headers, chosen_files
SELECT survey_id, path, line_no, f.record_name, c.path IS NOT NULL AS chosen,
       map_from_entries([
           (f.header[i], fields[i]) FOR i IN range(1, len(fields) + 1) IF NOT list_contains(f.header[i + 1:], f.header[i])
       ]) AS cells
FROM split_lines
JOIN file_headers f USING (survey_id, path)
LEFT JOIN chosen_files c USING (survey_id, path)
WHERE line_no <> 1 AND len(fields) = len(f.header)
