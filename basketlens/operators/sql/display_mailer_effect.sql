SELECT product_id, week_no,
       CAST(COALESCE(SUM(sales_value) FILTER (promoted), 0) AS DOUBLE) AS promoted_sales,
       COUNT(DISTINCT store_id) FILTER (promoted) AS promoted_stores,
       CAST(COALESCE(SUM(sales_value) FILTER (NOT promoted), 0) AS DOUBLE) AS other_sales,
       COUNT(DISTINCT store_id) FILTER (NOT promoted) AS other_stores
FROM (
    SELECT t.product_id, t.week_no, t.store_id, t.sales_value, EXISTS (
        SELECT 1 FROM causal_data c
        WHERE c.product_id = t.product_id AND c.store_id = t.store_id AND c.week_no = t.week_no
          AND ((c.display IS NOT NULL AND c.display <> '0') OR (c.mailer IS NOT NULL AND c.mailer <> '0'))) AS promoted
    FROM transaction_data t WHERE t.product_id IS NOT NULL) AS tagged
GROUP BY product_id, week_no
