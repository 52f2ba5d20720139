-- 100-bin equal-width histograms of the ten numeric features.
WITH f AS ({features}),
l AS (
  SELECT series, v FROM (
    SELECT float_value::DOUBLE AS float_value, float_position_in_bucket, n_stickers::DOUBLE AS n_stickers,
           total_sticker_value::DOUBLE AS total_sticker_value, max_sticker_value::DOUBLE AS max_sticker_value,
           sticker_to_base_ratio, fade_pct::DOUBLE AS fade_pct, fade_rank::DOUBLE AS fade_rank,
           blue_gem_playside, keychain_ref_price::DOUBLE AS keychain_ref_price FROM f)
  UNPIVOT (v FOR series IN (float_value, float_position_in_bucket, n_stickers, total_sticker_value,
           max_sticker_value, sticker_to_base_ratio, fade_pct, fade_rank, blue_gem_playside, keychain_ref_price))),
rg AS (SELECT series, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY series),
b AS (SELECT l.series, least(floor((v - lo) / ((hi - lo) / 100)), 99)::INTEGER AS bin FROM l JOIN rg USING (series)),
k AS (SELECT series, lo, hi, unnest(range(0, 100)) AS bin FROM rg)
SELECT k.series, k.bin::INTEGER AS bin, lo + k.bin * (hi - lo) / 100 AS lo, lo + (k.bin + 1) * (hi - lo) / 100 AS hi,
       (SELECT count(*) FROM b WHERE b.series = k.series AND b.bin = k.bin) AS n
FROM k
