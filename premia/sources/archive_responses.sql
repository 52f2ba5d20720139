-- One archived body per response with its day, item slug and file name.
SELECT DISTINCT ON (response_id) response_id, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
       lower(replace(market_hash_name, ' ', '_')) AS slug,
       lower(replace(market_hash_name, ' ', '_')) || '_sales_history.json' AS file_name, body
FROM sale_responses
