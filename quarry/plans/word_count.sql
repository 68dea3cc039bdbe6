WITH tokens AS (
  SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM title_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word
