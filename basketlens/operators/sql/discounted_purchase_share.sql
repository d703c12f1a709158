SELECT household_key AS household_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE COALESCE(retail_disc, 0) <> 0 OR coupon_disc <> 0) AS BIGINT)
         AS discounted_lines,
       CAST(COUNT(*) FILTER (WHERE COALESCE(retail_disc, 0) <> 0 OR coupon_disc <> 0) AS DOUBLE)
         / COUNT(*) AS share
FROM transaction_data GROUP BY household_key
