-- Position of the wear value inside its named wear bucket.
SELECT market_hash_name, paint_index, id, wear_name, float_value,
       CASE wear_name
         WHEN 'Factory New' THEN (float_value::DOUBLE - 0.0) / 0.07
         WHEN 'Minimal Wear' THEN (float_value::DOUBLE - 0.07) / 0.08
         WHEN 'Field-Tested' THEN (float_value::DOUBLE - 0.15) / 0.23
         WHEN 'Well-Worn' THEN (float_value::DOUBLE - 0.38) / 0.07
         WHEN 'Battle-Scarred' THEN (float_value::DOUBLE - 0.45) / 0.55
         ELSE 0.0 END AS float_position_in_bucket
FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
      ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1
