WITH f AS (
  SELECT path, CAST(line_no AS INTEGER) AS line_no, string_split(value, '|') AS x
  FROM landing_lines WHERE starts_with(path, 'warehouse/recharge_details/')
)
SELECT path, line_no, x[1] AS phone_number, x[2] AS rec_date, x[3] AS channel, x[4] AS plan,
       x[5] AS amount
FROM f
