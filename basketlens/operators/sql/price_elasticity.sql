, weeks AS (
    SELECT product_id, sum(quantity)::DOUBLE AS units, sum(sales_value)::DOUBLE AS sales
    FROM transaction_data WHERE product_id IS NOT NULL
    GROUP BY product_id, store_id, week_no HAVING units > 0 AND sales > 0
)
SELECT product_id, count(*) AS observations,
       CASE WHEN var_pop(ln(sales / units)) >= 1e-12 THEN regr_slope(ln(units), ln(sales / units)) END AS elasticity
FROM weeks GROUP BY product_id
