SELECT CAST(count(*) AS BIGINT) AS cnt FROM call_details
