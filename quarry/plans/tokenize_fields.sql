WITH parts AS (
  SELECT line_no, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t,;.?!\-:@\[\](){}_*/]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t,;.?!\-:@\[\](){}_*/]+$', ''), '[ \t,;.?!\-:@\[\](){}_*/]') END AS toks FROM title_lines
),
tokens AS (
  SELECT line_no, unnest(range(len(toks))) AS position, unnest(toks) AS raw FROM parts
)
SELECT line_no, CAST(position AS INTEGER) AS position, lower(regexp_replace(replace(raw, 'İ', 'i̇'), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS word FROM tokens
