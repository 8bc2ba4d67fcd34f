-- Every listed file with its folder and name, and its path with ASCII letters in lower case.
SELECT *, split_part(path, '/', -1) AS file_name, left(path, length(path) - length(file_name)) AS folder,
       translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_path
FROM file_listing
WHERE entry_type = 'file'
