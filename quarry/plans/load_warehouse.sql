SELECT 'call_detail_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM call_details
UNION ALL
SELECT 'recharge_details', CAST(count(*) AS BIGINT) FROM landing_lines
WHERE starts_with(path, 'warehouse/recharge_details/')
UNION ALL
SELECT 'customer_details', CAST(count(*) AS BIGINT) FROM landing_lines
WHERE starts_with(path, 'warehouse/customer_details/')
