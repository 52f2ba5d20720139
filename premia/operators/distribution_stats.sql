-- Distribution summary of the raw ratios, with and without apex outliers (population moments).
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_hash_name, paint_index, id
                 ORDER BY _ingested_at DESC, src_response_id DESC, src_pos DESC) AS rn FROM sale_log) WHERE rn = 1),
r AS (SELECT price::DOUBLE / ref_base_price AS rb, price::DOUBLE / ref_predicted_price AS rc FROM latest
      WHERE price > 0 AND ref_base_price > 0 AND ref_predicted_price > 0),
s AS (
  SELECT 'ratio_b_all' AS series, rb AS v FROM r UNION ALL
  SELECT 'ratio_c_all', rc FROM r UNION ALL
  SELECT 'ratio_b_clean', rb FROM r WHERE rb <= 10 AND rc <= 10 UNION ALL
  SELECT 'ratio_c_clean', rc FROM r WHERE rb <= 10 AND rc <= 10),
m AS (SELECT series, avg(v) AS mean, stddev_pop(v) AS std FROM s GROUP BY series)
SELECT s.series, count(*) AS n, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, max(v) AS max, max(v) / quantile_cont(v, 0.5) AS max_over_median,
       any_value(m.mean) AS mean, any_value(m.std) AS std,
       avg(power(v - m.mean, 3)) / power(any_value(m.std), 3) AS skew,
       avg(power(v - m.mean, 4)) / power(any_value(m.std), 4) - 3 AS kurtosis
FROM s JOIN m USING (series) GROUP BY s.series
