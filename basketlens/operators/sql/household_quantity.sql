SELECT household_key AS household_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM transaction_data GROUP BY household_key
