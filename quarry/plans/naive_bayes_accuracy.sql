WITH tr AS (SELECT * FROM health_records WHERE split = 'train' AND label IN (0, 1)),
n AS (SELECT count(*) AS total FROM tr),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
sums AS (
  SELECT label, j - 1 AS feature_index, sum(features[j]) AS s
  FROM tr, range(1, 9) r(j) GROUP BY label, j
),
tot AS (SELECT label, sum(s) AS st FROM sums GROUP BY label),
params AS (
  SELECT s.label, s.feature_index, ln(c.n_c + 1) - ln(n.total + 2) AS log_prior,
         ln(s.s + 1) - ln(t.st + 8) AS log_theta
  FROM sums s JOIN cls c ON s.label = c.label JOIN tot t ON s.label = t.label, n
),
scores AS (
  SELECT h.record_id, h.label AS stored_label, p.label AS cand,
         max(p.log_prior) + sum(h.features[p.feature_index + 1] * p.log_theta) AS score
  FROM tr h, params p GROUP BY h.record_id, h.label, p.label
),
pred AS (
  SELECT record_id, stored_label AS label, cand AS prediction,
         row_number() OVER (PARTITION BY record_id ORDER BY score DESC, cand) AS rn
  FROM scores
)
SELECT CAST(count(*) AS BIGINT) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
       AS accuracy
FROM pred WHERE rn = 1
