WITH pop AS (SELECT least(50000, count(*)) AS p FROM title_lines),
draws AS (
  SELECT i AS draw,
         CAST(('0x' || substr(sha1('user-0001:' || CAST(i AS VARCHAR)), 1, 15)) AS BIGINT) % pop.p
           AS line_no
  FROM range(10000) r(i), pop
)
SELECT d.draw, d.line_no, t.value FROM draws d JOIN title_lines t ON d.line_no = t.line_no
