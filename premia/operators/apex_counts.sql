-- Apex outlier counts over clean deduplicated sales.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (SELECT price::DOUBLE / ref_base_price AS rb, price::DOUBLE / ref_predicted_price AS rc FROM latest
      WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE rb > 10) AS n_above_b, count(*) FILTER (WHERE rc > 10) AS n_above_c,
       count(*) FILTER (WHERE rb <= 10 AND rc <= 10) AS n_kept,
       count(*) - count(*) FILTER (WHERE rb <= 10 AND rc <= 10) AS n_removed
FROM r
