SELECT household_id, quarter, CAST(s AS DOUBLE) AS sales,
       CASE WHEN SUM(s) OVER (PARTITION BY household_id) <> 0
            THEN CAST(s AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY household_id) AS DOUBLE) END AS share
FROM (SELECT household_key AS household_id, CAST(quarter(trans_ts) AS INTEGER) AS quarter,
             SUM(sales_value) AS s
      FROM transaction_data GROUP BY household_key, quarter(trans_ts))
