-- Newest fifth of the feature rows is the test set; ties on the cutoff go to test.
WITH f AS ({features}),
c AS (SELECT sold_at AS cutoff FROM f ORDER BY sold_at
      LIMIT 1 OFFSET (SELECT floor(count(*) * (1 - 0.2::DOUBLE))::BIGINT FROM f))
SELECT market_hash_name, paint_index, id, sold_at,
       CASE WHEN sold_at < (SELECT cutoff FROM c) THEN 'train' ELSE 'test' END AS split
FROM f
