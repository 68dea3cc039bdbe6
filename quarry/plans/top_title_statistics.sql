WITH delims AS (
  SELECT value AS d FROM landing_lines WHERE path = 'misc/delimiters.txt'
),
parts AS (
  SELECT t.line_no,
         list_filter(string_split(translate(t.value, delims.d, repeat(chr(10), length(delims.d))),
                                  chr(10)), lambda x: x <> '') AS toks
  FROM title_lines t, delims
),
tokens AS (
  SELECT line_no, unnest(range(len(toks))) AS position, unnest(toks) AS raw FROM parts
),
words AS (
  SELECT line_no, position, lower(regexp_replace(replace(regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'İ', 'i̇'), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS word FROM tokens
),
stop AS (SELECT DISTINCT value AS item FROM landing_lines WHERE path = 'misc/stopwords.txt'),
kept AS (SELECT * FROM words WHERE word NOT IN (SELECT item FROM stop)),
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM kept GROUP BY word)
, top AS (
  SELECT word, count FROM counts ORDER BY count DESC, word DESC LIMIT 10
),
agg AS (
  SELECT count(*) AS m, CAST(sum(count) AS HUGEINT) AS s, min(count) AS mn, max(count) AS mx
  FROM top
),
st AS (SELECT m, s, mn, mx, s // 10 AS mean FROM agg WHERE m > 0),
v AS (
  SELECT st.*, (SELECT sum(CAST(st.mean - t.count AS HUGEINT) * CAST(st.mean - t.count AS HUGEINT))
                FROM top t) // 10 AS var
  FROM st
)
SELECT 'Mean' AS stat, CAST(mean AS BIGINT) AS value FROM v
UNION ALL SELECT 'Sum', CAST(s AS BIGINT) FROM v
UNION ALL SELECT 'Min', CAST(mn AS BIGINT) FROM v
UNION ALL SELECT 'Max', CAST(mx AS BIGINT) FROM v
UNION ALL SELECT 'Var', CAST(var AS BIGINT) FROM v
