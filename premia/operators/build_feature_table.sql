-- Model-ready feature rows: newest versions, positive prices, both ratios at most 10.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (
  SELECT *, price::DOUBLE / ref_base_price AS ratio_b, price::DOUBLE / ref_predicted_price AS ratio_c,
         CASE WHEN blue_gem IS NOT NULL AND json_valid(blue_gem) AND json_type(blue_gem) = 'OBJECT'
              THEN blue_gem END AS bg,
         coalesce(list_sum([x.ref_price::BIGINT for x in stickers]), 0)::BIGINT AS total_sticker_value
  FROM latest WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0)
SELECT market_hash_name, paint_index, id, float_value,
       CASE wear_name
         WHEN 'Factory New' THEN (float_value::DOUBLE - 0.0) / 0.07
         WHEN 'Minimal Wear' THEN (float_value::DOUBLE - 0.07) / 0.08
         WHEN 'Field-Tested' THEN (float_value::DOUBLE - 0.15) / 0.23
         WHEN 'Well-Worn' THEN (float_value::DOUBLE - 0.38) / 0.07
         WHEN 'Battle-Scarred' THEN (float_value::DOUBLE - 0.45) / 0.55
         ELSE 0.0 END AS float_position_in_bucket,
       len(stickers)::INTEGER AS n_stickers, total_sticker_value,
       coalesce(list_max([x.ref_price for x in stickers]), 0)::INTEGER AS max_sticker_value,
       total_sticker_value::DOUBLE / ref_base_price AS sticker_to_base_ratio,
       coalesce(fade_pct, 0.0)::FLOAT AS fade_pct, coalesce(fade_rank, 0)::BIGINT AS fade_rank,
       coalesce(fade_type, 'none') AS fade_type,
       CASE
         WHEN json_type(bg, '$.playside_blue') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT')
           THEN json_extract(bg, '$.playside_blue')::DOUBLE
         WHEN json_type(bg, '$.playside_blue') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(bg, '$.playside_blue'),
                                    '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN trim(json_extract_string(bg, '$.playside_blue'))::DOUBLE
         ELSE 0.0 END AS blue_gem_playside,
       coalesce(keychain_ref_price, 0)::INTEGER AS keychain_ref_price,
       def_index, paint_seed, rarity, wear_name, is_stattrak, is_souvenir,
       ln(ratio_b) AS target_b, ln(ratio_c) AS target_c, sold_at
FROM r WHERE ratio_b <= 10 AND ratio_c <= 10
