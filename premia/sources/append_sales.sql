-- Rows of the sales log per UTC sale month.
SELECT (year(timezone('UTC', sold_at)) * 100 + month(timezone('UTC', sold_at)))::INTEGER AS sold_month,
       count(*) AS n
FROM sale_log GROUP BY 1
