-- Population covariance and Pearson r for every ordered pair of the ten numeric features.
WITH f AS ({features}),
l AS (
  SELECT rid, name, v FROM (
    SELECT row_number() OVER () AS rid, float_value::DOUBLE AS float_value, float_position_in_bucket,
           n_stickers::DOUBLE AS n_stickers, total_sticker_value::DOUBLE AS total_sticker_value,
           max_sticker_value::DOUBLE AS max_sticker_value, sticker_to_base_ratio, fade_pct::DOUBLE AS fade_pct,
           fade_rank::DOUBLE AS fade_rank, blue_gem_playside, keychain_ref_price::DOUBLE AS keychain_ref_price
    FROM f) UNPIVOT (v FOR name IN (float_value, float_position_in_bucket, n_stickers, total_sticker_value,
      max_sticker_value, sticker_to_base_ratio, fade_pct, fade_rank, blue_gem_playside, keychain_ref_price))),
p AS (
  SELECT a.name AS x, b.name AS y, covar_pop(a.v, b.v) AS covariance, stddev_pop(a.v) AS sx, stddev_pop(b.v) AS sy
  FROM l a JOIN l b USING (rid) GROUP BY 1, 2)
SELECT x, y, covariance,
       CASE WHEN sx > 0 AND sy > 0 THEN CASE WHEN x = y THEN 1.0 ELSE greatest(-1.0, least(1.0, covariance / (sx * sy))) END END AS r
FROM p
