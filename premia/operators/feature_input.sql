-- The deduplicated sale columns the features derive from, plus the sale id.
SELECT price, ref_base_price, ref_predicted_price, float_value, wear_name, def_index, paint_index, paint_seed,
       rarity, is_stattrak, is_souvenir, stickers, keychain_ref_price, fade_pct, fade_rank, fade_type, blue_gem,
       market_hash_name, sold_at, id
FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
      ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1
