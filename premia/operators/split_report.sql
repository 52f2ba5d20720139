-- Size and time range of each side of the temporal split, and the leak flag.
WITH f AS ({features}),
c AS (SELECT sold_at AS cutoff FROM f ORDER BY sold_at
      LIMIT 1 OFFSET (SELECT floor(count(*) * (1 - 0.2::DOUBLE))::BIGINT FROM f)),
s AS (SELECT *, CASE WHEN sold_at < (SELECT cutoff FROM c) THEN 'train' ELSE 'test' END AS split FROM f),
g AS (SELECT split, count(*) AS n, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at FROM s GROUP BY split)
SELECT split, n, first_sold_at, last_sold_at, (SELECT cutoff FROM c) AS cutoff,
       coalesce((SELECT min(first_sold_at) FROM g WHERE split = 'test') <=
                (SELECT max(last_sold_at) FROM g WHERE split = 'train'), false) AS leak
FROM g
