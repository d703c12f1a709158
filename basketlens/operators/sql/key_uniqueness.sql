SELECT 'hh_demographic' AS table_name, 'household_id' AS key_column,
       CAST(COUNT(DISTINCT household_key) AS BIGINT) AS distinct_keys, CAST(COUNT(*) AS BIGINT) AS rows,
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT household_key) / COUNT(*) END AS ratio
FROM hh_demographic
UNION ALL SELECT 'product', 'product_id', COUNT(DISTINCT product_id), COUNT(*),
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT product_id) / COUNT(*) END FROM product
UNION ALL SELECT 'campaign_desc', 'campaign_id', COUNT(DISTINCT campaign), COUNT(*),
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT campaign) / COUNT(*) END FROM campaign_desc
UNION ALL SELECT 'transaction_data', 'basket_id', COUNT(DISTINCT basket_id), COUNT(*),
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT basket_id) / COUNT(*) END FROM transaction_data
UNION ALL SELECT 'coupon', 'coupon_upc', COUNT(DISTINCT coupon_upc), COUNT(*),
       CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT coupon_upc) / COUNT(*) END FROM coupon
