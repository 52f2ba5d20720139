-- Median price and paid share per sticker and number of copies; the name is the greatest of its names.
WITH f AS ({features}),
latest AS (
  SELECT * FROM sale_log
  QUALIFY row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                             ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) = 1),
applied AS (
  SELECT market_hash_name, paint_index, id, price - ref_predicted_price AS over, unnest(stickers) AS s
  FROM latest SEMI JOIN f USING (market_hash_name, paint_index, id)),
priced AS (
  SELECT *, s.sticker_id AS sticker_id, sum(s.ref_price) OVER (PARTITION BY market_hash_name, paint_index, id) AS total,
         count(*) OVER (PARTITION BY market_hash_name, paint_index, id, s.sticker_id) AS copies,
         row_number() OVER (PARTITION BY market_hash_name, paint_index, id, s.sticker_id) AS place
  FROM applied WHERE s.sticker_id IS NOT NULL AND s.ref_price > 0)
SELECT sticker_id, copies::INTEGER AS copies, max(s.name) AS name, count(*) FILTER (place = 1) AS n_sales,
       median(s.ref_price::DOUBLE) AS median_ref_price,
       median(over::DOUBLE / total) FILTER (place = 1) AS median_paid_share
FROM priced GROUP BY ALL
