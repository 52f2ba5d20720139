-- Correlation of each numeric feature with each log target, ranked by |r| within the target.
WITH f AS ({features}),
l AS (
  SELECT rid, target_b, target_c, name, v FROM (
    SELECT row_number() OVER () AS rid, target_b, target_c, float_value::DOUBLE AS float_value, float_position_in_bucket,
           n_stickers::DOUBLE AS n_stickers, total_sticker_value::DOUBLE AS total_sticker_value,
           max_sticker_value::DOUBLE AS max_sticker_value, sticker_to_base_ratio, fade_pct::DOUBLE AS fade_pct,
           fade_rank::DOUBLE AS fade_rank, blue_gem_playside, keychain_ref_price::DOUBLE AS keychain_ref_price
    FROM f) UNPIVOT (v FOR name IN (float_value, float_position_in_bucket, n_stickers, total_sticker_value,
      max_sticker_value, sticker_to_base_ratio, fade_pct, fade_rank, blue_gem_playside, keychain_ref_price))),
t AS (
  SELECT name, target, y, v FROM l UNPIVOT (y FOR target IN (target_b, target_c))),
p AS (
  SELECT target, name AS feature,
         CASE WHEN stddev_pop(v) > 0 AND stddev_pop(y) > 0
              THEN greatest(-1.0, least(1.0, covar_pop(y, v) / (stddev_pop(y) * stddev_pop(v)))) END AS r
  FROM t GROUP BY 1, 2)
SELECT target, feature, r,
       (row_number() OVER (PARTITION BY target ORDER BY abs(r) DESC NULLS LAST, feature))::INTEGER AS rank
FROM p
