, m AS (SELECT household_key AS household_id, CAST(SUM(sales_value) AS DOUBLE) AS total_sales,
               CAST(COUNT(DISTINCT basket_id) AS DOUBLE) AS basket_count,
               CAST(SUM(sales_value) AS DOUBLE) / COUNT(DISTINCT basket_id) AS avg_basket_size
        FROM transaction_data GROUP BY household_key),
l AS (UNPIVOT m ON total_sales, basket_count, avg_basket_size INTO NAME metric VALUE value),
nb AS (SELECT * FROM (VALUES ('total_sales', 50), ('basket_count', 40), ('avg_basket_size', 40)) x(metric, bins)),
st AS (SELECT l.metric, nb.bins,
              CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
              CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
       FROM l JOIN nb ON nb.metric = l.metric WHERE value IS NOT NULL GROUP BY l.metric, nb.bins),
st2 AS (SELECT *, (hi - lo) / bins AS w FROM st),
c AS (SELECT l.metric, LEAST(CAST(FLOOR((value - lo) / w) AS INTEGER), bins - 1) AS bin, COUNT(*) AS n
      FROM l JOIN st2 ON st2.metric = l.metric WHERE value IS NOT NULL GROUP BY 1, 2),
g AS (SELECT metric, lo, w, CAST(UNNEST(range(0, bins)) AS INTEGER) AS bin FROM st2)
SELECT g.metric, g.bin, g.lo + g.bin * g.w AS bin_low, g.lo + (g.bin + 1) * g.w AS bin_high,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS households
FROM g LEFT JOIN c ON c.metric = g.metric AND c.bin = g.bin
