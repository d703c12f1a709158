SELECT department, segment, coupon_sales, other_sales,
       CASE WHEN coupon_sales + other_sales <> 0
            THEN coupon_sales / (coupon_sales + other_sales) END AS coupon_share
FROM (
  SELECT d.department, s.segment,
         CAST(COALESCE((SELECT SUM(t.sales_value) FROM transaction_data t
                        JOIN product p ON p.product_id = t.product_id
                        JOIN features f ON f.household_id = t.household_key
                        WHERE p.department = d.department AND f.segment = s.segment
                          AND COALESCE(t.coupon_disc, 0) <> 0), 0) AS DOUBLE) AS coupon_sales,
         CAST(COALESCE((SELECT SUM(t.sales_value) FROM transaction_data t
                        JOIN product p ON p.product_id = t.product_id
                        JOIN features f ON f.household_id = t.household_key
                        WHERE p.department = d.department AND f.segment = s.segment
                          AND COALESCE(t.coupon_disc, 0) = 0), 0) AS DOUBLE) AS other_sales
  FROM (SELECT DISTINCT p.department FROM transaction_data t
        JOIN product p ON p.product_id = t.product_id WHERE p.department IS NOT NULL) d
  CROSS JOIN (VALUES ('Low'), ('Avg'), ('High'), ('VIP')) s(segment)
) grid
