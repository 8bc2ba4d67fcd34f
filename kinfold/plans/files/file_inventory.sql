-- uses: listed_files
SELECT path, folder, file_name,
       if(contains(file_name, '.'), array_to_string(string_split(file_name, '.')[:-2], '.'), file_name) AS root_name,
       if(contains(file_name, '.'), lower(split_part(file_name, '.', -1)), NULL) AS extension,
       nullif(regexp_extract(file_name, '^[0-9]{1,18}\.[A-Za-z0-9_]+'), '') AS file_code,
       split_part(file_code, '.', 1)::BIGINT AS survey_number,
       upper(split_part(file_code, '.', 2)) AS survey_name,
       if(extension = 'csv' AND len(string_split(file_name, '.')) > 2, upper(split_part(file_name, '.', -2)), NULL) AS record_name,
       size_bytes, modified_at
FROM listed_files
