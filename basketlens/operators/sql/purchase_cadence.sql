SELECT household_key AS household_id,
       CAST(SUM(quantity) AS DOUBLE) / COUNT(DISTINCT basket_id) AS units_per_basket,
       CAST(COUNT(DISTINCT day) AS BIGINT) AS shopping_days,
       CASE WHEN COUNT(DISTINCT day) > 1
            THEN CAST(MAX(day) - MIN(day) AS DOUBLE) / (COUNT(DISTINCT day) - 1) END AS mean_gap_days
FROM transaction_data GROUP BY household_key
