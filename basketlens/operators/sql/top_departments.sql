SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, department) AS INTEGER) AS rank,
       department, CAST(sales AS DOUBLE) AS sales_value
FROM (SELECT p.department, SUM(t.sales_value) AS sales
      FROM transaction_data t JOIN product p ON p.product_id = t.product_id
      JOIN features f ON f.household_id = t.household_key
      WHERE f.segment = 'VIP' AND p.department IS NOT NULL GROUP BY p.department)
ORDER BY sales DESC, department LIMIT 10
