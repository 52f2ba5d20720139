-- Newest version of each sale key: greatest load time, then response, then position.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY market_hash_name, paint_index, id
    ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn
  FROM sale_log) WHERE rn = 1
