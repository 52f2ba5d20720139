-- Feature-row count and the first five feature rows in sale-key order.
WITH f AS ({features})
SELECT *, (SELECT count(*) FROM f) AS n_rows FROM f ORDER BY market_hash_name, paint_index, id LIMIT 5
