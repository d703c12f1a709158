SELECT household_key AS household_id, basket_id, day,
       CAST(COUNT(product_id) AS BIGINT) AS n_items, CAST(SUM(quantity) AS BIGINT) AS qty,
       CAST(SUM(sales_value) AS DOUBLE) AS sales,
       CAST(COALESCE(SUM(retail_disc), 0) AS DOUBLE) AS retail_disc,
       CAST(COALESCE(SUM(coupon_disc), 0) AS DOUBLE) AS coupon_disc,
       CAST(COALESCE(SUM(coupon_match_disc), 0) AS DOUBLE) AS coupon_match_disc
FROM transaction_data GROUP BY household_key, basket_id, day
