-- Training mean and population std of the eleven numeric model inputs.
WITH f AS ({features}),
c AS (SELECT sold_at AS cutoff FROM f ORDER BY sold_at
      LIMIT 1 OFFSET (SELECT floor(count(*) * (1 - 0.2::DOUBLE))::BIGINT FROM f)),
t AS (
  SELECT float_value::DOUBLE AS float_value, float_position_in_bucket, n_stickers::DOUBLE AS n_stickers,
         total_sticker_value::DOUBLE AS total_sticker_value, sticker_to_base_ratio, fade_pct::DOUBLE AS fade_pct,
         fade_rank::DOUBLE AS fade_rank, blue_gem_playside, keychain_ref_price::DOUBLE AS keychain_ref_price,
         is_stattrak::INT::DOUBLE AS is_stattrak, is_souvenir::INT::DOUBLE AS is_souvenir
  FROM f WHERE sold_at < (SELECT cutoff FROM c)),
l AS (SELECT feature, v FROM t UNPIVOT (v FOR feature IN (float_value, float_position_in_bucket, n_stickers,
      total_sticker_value, sticker_to_base_ratio, fade_pct, fade_rank, blue_gem_playside, keychain_ref_price,
      is_stattrak, is_souvenir)))
SELECT feature, avg(v) AS mean, stddev_pop(v) AS std FROM l GROUP BY feature
