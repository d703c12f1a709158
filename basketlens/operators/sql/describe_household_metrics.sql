, m AS (SELECT household_key AS household_id, CAST(SUM(quantity) AS DOUBLE) AS quantity,
               CAST(SUM(sales_value) AS DOUBLE) AS total_sales,
               CAST(COUNT(DISTINCT basket_id) AS DOUBLE) AS basket_count,
               CAST(SUM(sales_value) AS DOUBLE) / COUNT(DISTINCT basket_id) AS avg_basket_size
        FROM transaction_data GROUP BY household_key),
l AS (UNPIVOT m ON quantity, total_sales, basket_count, avg_basket_size INTO NAME metric VALUE value)
SELECT metric, CAST(COUNT(value) AS BIGINT) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM l GROUP BY metric
