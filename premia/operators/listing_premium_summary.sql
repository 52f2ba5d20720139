WITH latest AS (
  SELECT * FROM sale_log
  QUALIFY row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                             ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) = 1
), listings AS (
  SELECT * FROM (SELECT * FROM listing_snapshots
                 QUALIFY row_number() OVER (PARTITION BY listing_id, market_hash_name, paint_index, _snapshot_date
                                            ORDER BY _ingested_at DESC, price) = 1)
  WHERE price > 0
), days AS (
  SELECT _snapshot_date, market_hash_name, paint_index, count(*) AS n_listings, min(price) AS min_ask,
         median(price) AS median_ask
  FROM listings GROUP BY ALL
)
SELECT d.*, s.sold_at AS last_sold_at, s.price AS last_price, s.ref_base_price AS last_base_price,
       median_ask / s.price AS ask_over_sale, median_ask / s.ref_base_price AS ask_over_base
FROM days d LEFT JOIN latest s
  ON s.market_hash_name = d.market_hash_name AND s.paint_index = d.paint_index
 AND s.price > 0 AND s.ref_base_price > 0 AND s.ref_predicted_price > 0
 AND CAST(s.sold_at AS DATE) <= d._snapshot_date
QUALIFY row_number() OVER (PARTITION BY d._snapshot_date, d.market_hash_name, d.paint_index
                           ORDER BY s.sold_at DESC NULLS LAST, s.id DESC) = 1
