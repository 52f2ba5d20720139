-- The twenty largest ratios above 10 per ratio series (ties broken by the sale key).
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (SELECT *, price::DOUBLE / ref_base_price AS ratio_b, price::DOUBLE / ref_predicted_price AS ratio_c FROM latest
      WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0),
l AS (SELECT 'ratio_b' AS ratio, ratio_b AS value, * FROM r WHERE ratio_b > 10 UNION ALL
      SELECT 'ratio_c', ratio_c, * FROM r WHERE ratio_c > 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ratio ORDER BY value DESC, market_hash_name, paint_index, id) AS rank FROM l)
SELECT ratio, rank::INTEGER AS rank, value, market_hash_name, paint_index, id, wear_name, float_value, ratio_b, ratio_c
FROM ranked WHERE rank <= 20
