WITH parts AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '[ \t\n\x0B\f\r0-9!"#$%&''()*+,./:;<=>?@\[\\\]^_`{}~]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r0-9!"#$%&''()*+,./:;<=>?@\[\\\]^_`{}~]+$', ''), '[ \t\n\x0B\f\r0-9!"#$%&''()*+,./:;<=>?@\[\\\]^_`{}~]+')
         END AS toks
  FROM stream_lines
),
tokens AS (
  SELECT file_name, line_no, unnest(range(len(toks))) AS position, unnest(toks) AS word
  FROM parts
),
stop AS (SELECT DISTINCT value AS item FROM landing_lines WHERE path = 'misc/stream_stopwords.txt'),
low AS (SELECT file_name, line_no, position, lower(regexp_replace(replace(word, 'İ', 'i̇'), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS word FROM tokens)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(position AS INTEGER) AS position, word
FROM low WHERE word NOT IN (SELECT item FROM stop)
