-- Non-positive price counts and shares over the deduplicated sales.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE price <= 0) AS n_price_le0,
       (count(*) FILTER (WHERE price <= 0))::DOUBLE / count(*) AS share_price_le0,
       count(*) FILTER (WHERE ref_base_price <= 0) AS n_base_le0,
       (count(*) FILTER (WHERE ref_base_price <= 0))::DOUBLE / count(*) AS share_base_le0,
       count(*) FILTER (WHERE ref_predicted_price <= 0) AS n_pred_le0,
       (count(*) FILTER (WHERE ref_predicted_price <= 0))::DOUBLE / count(*) AS share_pred_le0,
       count(*) FILTER (WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0) AS n_clean
FROM latest
