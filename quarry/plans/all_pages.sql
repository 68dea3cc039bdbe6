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
tgt AS (SELECT unnest(targets) AS id FROM lists),
pages AS (SELECT id FROM lists UNION SELECT id FROM tgt),
degrees AS (
  SELECT p.id, CAST(count(t.id) AS BIGINT) AS in_degree
  FROM pages p LEFT JOIN tgt t ON p.id = t.id GROUP BY p.id
)
SELECT id FROM pages
