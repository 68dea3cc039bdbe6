SELECT split_part(substr(path, 9), '/', 1) AS folder, path, CAST(line_no AS INTEGER) AS line_no,
       string_split(value, chr(9)) AS fields
FROM landing_lines WHERE starts_with(path, 'Website/') AND line_no > 0
