-- Sticker count, total and largest reference price, and total over base price.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
s AS (
  SELECT market_hash_name, paint_index, id, ref_base_price, len(stickers)::INTEGER AS n_stickers,
         coalesce(list_sum([x.ref_price::BIGINT for x in stickers]), 0)::BIGINT AS total_sticker_value,
         coalesce(list_max([x.ref_price for x in stickers]), 0)::INTEGER AS max_sticker_value
  FROM latest)
SELECT market_hash_name, paint_index, id, n_stickers, total_sticker_value, max_sticker_value,
       CASE WHEN ref_base_price <> 0 THEN total_sticker_value::DOUBLE / ref_base_price END AS sticker_to_base_ratio
FROM s
