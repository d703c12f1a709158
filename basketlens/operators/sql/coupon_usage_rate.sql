SELECT household_key AS household_id, CAST(COUNT(DISTINCT basket_id) AS BIGINT) AS baskets,
       CAST(COUNT(DISTINCT basket_id) FILTER (WHERE coupon_disc < 0) AS BIGINT) AS coupon_baskets,
       CAST(COUNT(DISTINCT basket_id) FILTER (WHERE coupon_disc < 0) AS DOUBLE)
         / COUNT(DISTINCT basket_id) AS coupon_usage_rate
FROM transaction_data GROUP BY household_key
