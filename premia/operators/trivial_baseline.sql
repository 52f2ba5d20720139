-- Error of predicting a zero log premium over the predicted price on the test rows.
WITH f AS ({features}),
c AS (SELECT sold_at AS cutoff FROM f ORDER BY sold_at
      LIMIT 1 OFFSET (SELECT floor(count(*) * (1 - 0.2::DOUBLE))::BIGINT FROM f)),
t AS (SELECT target_c AS y FROM f WHERE sold_at >= (SELECT cutoff FROM c))
SELECT 'target_c' AS target, count(*) AS n_test, sqrt(avg(y * y)) AS rmse_log,
       quantile_cont(abs(exp(y) - 1) / exp(y), 0.5) AS mdape
FROM t
