WITH pop AS (SELECT least(50000, count(*)) AS p FROM title_lines),
draws AS (
  SELECT i AS draw,
         CAST(('0x' || substr(sha1('user-0001:' || CAST(i AS VARCHAR)), 1, 15)) AS BIGINT) % pop.p
           AS line_no
  FROM range(10000) r(i), pop
),
picked AS (
  SELECT t.value FROM draws d JOIN title_lines t ON d.line_no = t.line_no
),
parts AS (SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t,;.?!\-:@\[\](){}_*/]+$', '') = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(value, '[ \t,;.?!\-:@\[\](){}_*/]+$', ''), '[ \t,;.?!\-:@\[\](){}_*/]') END AS toks FROM picked),
words AS (SELECT lower(regexp_replace(replace(raw, 'İ', 'i̇'), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS word FROM (SELECT unnest(toks) AS raw FROM parts)),
stop AS (SELECT DISTINCT value AS item FROM landing_lines WHERE path = 'misc/stopwords.txt'),
counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS count FROM words
  WHERE word NOT IN (SELECT item FROM stop) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM counts ORDER BY count DESC, word LIMIT 21
