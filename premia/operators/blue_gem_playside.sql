-- Play-side blue score: a JSON number, or a decimal-number string; anything else 0.0.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
j AS (
  SELECT market_hash_name, paint_index, id,
         CASE WHEN blue_gem IS NOT NULL AND json_valid(blue_gem) AND json_type(blue_gem) = 'OBJECT'
              THEN blue_gem END AS doc
  FROM latest)
SELECT market_hash_name, paint_index, id,
       CASE
         WHEN json_type(doc, '$.playside_blue') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT')
           THEN json_extract(doc, '$.playside_blue')::DOUBLE
         WHEN json_type(doc, '$.playside_blue') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(doc, '$.playside_blue'),
                                    '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN trim(json_extract_string(doc, '$.playside_blue'))::DOUBLE
         ELSE 0.0 END AS blue_gem_playside
FROM j
