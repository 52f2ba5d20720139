-- Profiling input columns of the deduplicated sales.
SELECT id, sold_at, price, ref_base_price, ref_predicted_price, market_hash_name, wear_name,
       is_stattrak, is_souvenir, float_value, len(stickers)::INTEGER AS n_stickers, _snapshot_date, paint_index
FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
      ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1
