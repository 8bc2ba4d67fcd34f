-- The closest GPS name of each survey's code, where one is close enough.
-- uses: survey_codes, listed_files
SELECT code, name, abs(unicode(code[6]) - unicode(name[6])) AS distance
FROM (SELECT DISTINCT code FROM survey_codes)
JOIN (SELECT upper(left(file_name, -4)) AS name FROM listed_files WHERE ends_with(lower_path, '.shp') AND length(name) >= 6)
  ON code[1:2] = name[1:2] AND code[5] = name[5]
WHERE distance < 8
QUALIFY row_number() OVER (PARTITION BY code ORDER BY distance, name) = 1
