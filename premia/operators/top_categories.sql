-- The twenty most frequent weapon kinds among feature rows.
WITH f AS ({features})
SELECT (row_number() OVER (ORDER BY count(*) DESC, def_index))::INTEGER AS rank, def_index, count(*) AS n
FROM f GROUP BY def_index ORDER BY rank LIMIT 20
