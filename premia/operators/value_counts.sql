-- Rows per value of five low-cardinality feature columns.
WITH f AS ({features})
SELECT 'wear_name' AS "column", wear_name AS value, count(*) AS n FROM f GROUP BY 2 UNION ALL
SELECT 'fade_type', fade_type, count(*) FROM f GROUP BY 2 UNION ALL
SELECT 'is_stattrak', CASE WHEN is_stattrak THEN 'true' WHEN NOT is_stattrak THEN 'false' END, count(*) FROM f GROUP BY 2 UNION ALL
SELECT 'is_souvenir', CASE WHEN is_souvenir THEN 'true' WHEN NOT is_souvenir THEN 'false' END, count(*) FROM f GROUP BY 2 UNION ALL
SELECT 'rarity', rarity::VARCHAR, count(*) FROM f GROUP BY 2
