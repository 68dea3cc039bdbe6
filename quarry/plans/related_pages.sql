WITH m AS (
  SELECT line_no, regexp_matches(value, '^[ \t\n\x0B\f\r]*([0-9]+):[ \t]*([0-9]+(?:[ \t]+[0-9]+)*)?[ \t\n\x0B\f\r]*\z') AS ok,
         regexp_extract(value, '^[ \t\n\x0B\f\r]*([0-9]+):[ \t]*([0-9]+(?:[ \t]+[0-9]+)*)?[ \t\n\x0B\f\r]*\z', 1) AS s, regexp_extract(value, '^[ \t\n\x0B\f\r]*([0-9]+):[ \t]*([0-9]+(?:[ \t]+[0-9]+)*)?[ \t\n\x0B\f\r]*\z', 2) AS t
  FROM link_lines
),
p AS (
  SELECT line_no, TRY_CAST(s AS BIGINT) AS id,
         CASE WHEN t = '' THEN []::BIGINT[]
              ELSE list_transform(string_split_regex(t, '[ \t]+'), lambda x: TRY_CAST(x AS BIGINT))
         END AS targets
  FROM m WHERE ok
),
lists AS (
  SELECT line_no, id, targets FROM p
  WHERE id IS NOT NULL AND len(list_filter(targets, lambda x: x IS NULL)) = 0
),
links AS (SELECT DISTINCT * FROM (SELECT id AS src, unnest(targets) AS id FROM lists)),
sizes AS (SELECT id, count(*) AS n FROM links GROUP BY id),
pairs AS (
  SELECT a.id, b.id AS related_id, count(*) AS common_sources
  FROM links a JOIN links b ON a.src = b.src AND a.id <> b.id GROUP BY a.id, b.id
),
scored AS (
  SELECT p.*, p.common_sources / (a.n + b.n - p.common_sources) AS similarity
  FROM pairs p JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = p.related_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id) AS position
  FROM scored
)
SELECT id, CAST(position AS INT) AS position, related_id, common_sources, similarity
FROM ranked WHERE position <= 10
