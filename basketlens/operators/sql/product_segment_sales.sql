SELECT pr.product_id, s.segment,
       CAST(COALESCE(SUM(t.sales_value) FILTER (WHERE f.segment = s.segment), 0) AS DOUBLE)
         AS sales_value
FROM (SELECT DISTINCT product_id FROM transaction_data WHERE product_id IS NOT NULL) pr
CROSS JOIN (VALUES ('Low'), ('Avg'), ('High'), ('VIP')) s(segment)
LEFT JOIN transaction_data t ON t.product_id = pr.product_id
LEFT JOIN features f ON f.household_id = t.household_key
GROUP BY pr.product_id, s.segment
