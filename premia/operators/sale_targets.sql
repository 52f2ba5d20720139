-- Raw ratios, log targets and apex/clean flags per deduplicated sale.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (
  SELECT market_hash_name, paint_index, id, price, ref_base_price, ref_predicted_price,
         CASE WHEN ref_base_price <> 0 THEN price::DOUBLE / ref_base_price END AS ratio_b,
         CASE WHEN ref_predicted_price <> 0 THEN price::DOUBLE / ref_predicted_price END AS ratio_c
  FROM latest)
SELECT market_hash_name, paint_index, id, ratio_b, ratio_c,
       CASE WHEN ratio_b > 0 THEN ln(ratio_b) END AS target_b,
       CASE WHEN ratio_c > 0 THEN ln(ratio_c) END AS target_c,
       coalesce(ratio_b > 10, true) OR coalesce(ratio_c > 10, true) AS apex,
       price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0 AS clean
FROM r
