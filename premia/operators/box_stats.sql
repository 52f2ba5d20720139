-- Quartiles and 1.5-IQR whiskers of each target per category value.
WITH f AS ({features}),
l AS (
  SELECT "column", value, target, y FROM (
    SELECT 'wear_name' AS "column", wear_name AS value, target_b, target_c FROM f UNION ALL
    SELECT 'fade_type', fade_type, target_b, target_c FROM f UNION ALL
    SELECT 'is_stattrak', CASE WHEN is_stattrak THEN 'true' ELSE 'false' END, target_b, target_c FROM f UNION ALL
    SELECT 'is_souvenir', CASE WHEN is_souvenir THEN 'true' ELSE 'false' END, target_b, target_c FROM f UNION ALL
    SELECT 'rarity', rarity::VARCHAR, target_b, target_c FROM f)
  UNPIVOT (y FOR target IN (target_b, target_c))),
q AS (
  SELECT "column", value, target, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
         quantile_cont(y, 0.75) AS q3
  FROM l GROUP BY ALL)
SELECT q."column", q.value, q.target, q.n, q.q1, q.median, q.q3,
       min(l.y) FILTER (WHERE l.y >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(l.y) FILTER (WHERE l.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       (row_number() OVER (PARTITION BY q."column", q.target ORDER BY q.median DESC, q.value))::INTEGER AS order_rank
FROM q JOIN l ON l."column" = q."column" AND l.value IS NOT DISTINCT FROM q.value AND l.target = q.target
GROUP BY q."column", q.value, q.target, q.n, q.q1, q.median, q.q3
