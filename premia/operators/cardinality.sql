-- Distinct values per categorical feature column, NULL counted as a value.
WITH f AS ({features}),
c AS (
  SELECT 'def_index' AS "column", count(DISTINCT def_index) + max((def_index IS NULL)::INT) AS n FROM f UNION ALL
  SELECT 'paint_seed', count(DISTINCT paint_seed) + max((paint_seed IS NULL)::INT) FROM f UNION ALL
  SELECT 'rarity', count(DISTINCT rarity) + max((rarity IS NULL)::INT) FROM f UNION ALL
  SELECT 'fade_type', count(DISTINCT fade_type) + max((fade_type IS NULL)::INT) FROM f UNION ALL
  SELECT 'wear_name', count(DISTINCT wear_name) + max((wear_name IS NULL)::INT) FROM f UNION ALL
  SELECT 'is_stattrak', count(DISTINCT is_stattrak) + max((is_stattrak IS NULL)::INT) FROM f UNION ALL
  SELECT 'is_souvenir', count(DISTINCT is_souvenir) + max((is_souvenir IS NULL)::INT) FROM f)
SELECT "column", n::BIGINT AS n_distinct, n = 1 AS constant FROM c
