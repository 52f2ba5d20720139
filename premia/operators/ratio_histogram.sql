-- 200-bin histograms of the raw and log ratios of clean sales, apex outliers removed.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (SELECT price::DOUBLE / ref_base_price AS rb, price::DOUBLE / ref_predicted_price AS rc FROM latest
      WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0),
k0 AS (SELECT rb, rc FROM r WHERE rb <= 10 AND rc <= 10),
l AS (
  SELECT 'ratio_b' AS series, rb AS v FROM k0 UNION ALL SELECT 'ratio_c', rc FROM k0 UNION ALL
  SELECT 'log_ratio_b', ln(rb) FROM k0 WHERE rb > 0 UNION ALL SELECT 'log_ratio_c', ln(rc) FROM k0 WHERE rc > 0),
rg AS (SELECT series, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY series),
b AS (SELECT l.series, least(floor((v - lo) / ((hi - lo) / 200)), 199)::INTEGER AS bin FROM l JOIN rg USING (series)),
k AS (SELECT series, lo, hi, unnest(range(0, 200)) AS bin FROM rg)
SELECT k.series, k.bin::INTEGER AS bin, lo + k.bin * (hi - lo) / 200 AS lo, lo + (k.bin + 1) * (hi - lo) / 200 AS hi,
       (SELECT count(*) FROM b WHERE b.series = k.series AND b.bin = k.bin) AS n
FROM k
