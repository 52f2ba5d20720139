-- Rows, responses and distinct sales per catalog entry and snapshot day of the raw log.
SELECT _snapshot_date, market_hash_name, paint_index, count(*) AS rows,
       count(DISTINCT src_response_id) AS n_responses, count(DISTINCT id) AS n_sales
FROM sale_log GROUP BY ALL
