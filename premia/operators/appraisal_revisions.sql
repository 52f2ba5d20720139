-- First and newest predicted price of every sale that was loaded more than once.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                               ORDER BY _ingested_at, src_response_id, src_pos) AS from_first,
         row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                            ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS from_newest
  FROM sale_log),
loads AS (SELECT market_hash_name, paint_index, id, count(DISTINCT _ingested_at) AS n_loads FROM sale_log GROUP BY ALL),
s AS (
  SELECT market_hash_name, paint_index, id, n_loads, n.price, o.ref_predicted_price AS first_predicted,
         n.ref_predicted_price AS newest_predicted,
         n.price > 0 AND first_predicted > 0 AND newest_predicted > 0 AS known,
         abs(newest_predicted - n.price) - abs(first_predicted - n.price) AS further
  FROM loads JOIN (FROM v WHERE from_first = 1) o USING (market_hash_name, paint_index, id)
  JOIN (FROM v WHERE from_newest = 1) n USING (market_hash_name, paint_index, id) WHERE n_loads > 1)
SELECT market_hash_name, paint_index, id, n_loads, price, first_predicted, newest_predicted,
       CASE WHEN known THEN newest_predicted::DOUBLE / first_predicted END AS revision,
       CASE WHEN known THEN CASE WHEN further < 0 THEN 'closer' WHEN further > 0 THEN 'away' ELSE 'same' END END AS moved
FROM s
