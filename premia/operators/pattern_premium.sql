-- How each paint seed sells against its finish, before the time split's cutoff and from it on.
WITH f AS ({features}),
c AS (SELECT sold_at AS cutoff FROM f ORDER BY sold_at
      LIMIT 1 OFFSET (SELECT floor(count(*) * (1 - 0.2::DOUBLE))::BIGINT FROM f)),
s AS (SELECT *, sold_at >= (SELECT cutoff FROM c) AS is_test FROM f WHERE paint_index > 0),
finish AS (SELECT def_index, paint_index, is_test, median(target_b) AS usual FROM s GROUP BY ALL),
pattern AS (SELECT def_index, paint_index, paint_seed, is_test, count(*) AS n, median(target_b) AS middle FROM s GROUP BY ALL),
p AS (SELECT *, exp(middle - usual) AS multiplier FROM pattern JOIN finish USING (def_index, paint_index, is_test))
SELECT a.def_index, a.paint_index, a.paint_seed, a.n AS n_train, a.multiplier,
       coalesce(b.n, 0) AS n_test, b.multiplier AS test_multiplier
FROM (FROM p WHERE NOT is_test) a LEFT JOIN (FROM p WHERE is_test) b USING (def_index, paint_index, paint_seed)
