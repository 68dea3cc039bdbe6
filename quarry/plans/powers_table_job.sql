WITH fam(table_name, family) AS (
  VALUES ('powers', 'personal'), ('powers', 'professional'), ('emp', 'personal'),
         ('emp', 'professional'), ('iemployee', 'personal'), ('iemployee', 'payroll'),
         ('iemployee', 'skills'), ('iemployee', 'insurance')
),
dup AS (
  SELECT batch_id, table_name, row_key, family, qualifier FROM cell_puts
  GROUP BY batch_id, table_name, row_key, family, qualifier HAVING count(*) > 1
),
checked AS (
  SELECT p.*,
         CASE WHEN f.family IS NULL THEN 'unknown_family'
              WHEN p.value IS NULL THEN 'null_value'
              WHEN d.batch_id IS NOT NULL THEN 'duplicate_in_batch' END AS reason
  FROM cell_puts p
  LEFT JOIN fam f ON p.table_name = f.table_name AND p.family = f.family
  LEFT JOIN dup d ON p.batch_id = d.batch_id AND p.table_name = d.table_name
    AND p.row_key = d.row_key AND p.family = d.family AND p.qualifier = d.qualifier
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY version DESC, put_id DESC) AS rn
  FROM checked WHERE reason IS NULL
),
cur AS (SELECT table_name, row_key, family, qualifier, value, version FROM ranked WHERE rn = 1)
SELECT row_key, family, qualifier, value FROM cur WHERE table_name = 'powers'
