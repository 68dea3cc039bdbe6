WITH parts AS (
  SELECT line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM title_lines
)
SELECT line_no, CAST(unnest(range(len(toks))) AS INTEGER) AS position, unnest(toks) AS word
FROM parts
