, latest AS (SELECT MAX(trans_ts) AS mx FROM transaction_data),
hhc AS (SELECT household_key AS household_id, CAST(COUNT(DISTINCT basket_id) AS BIGINT) AS frequency,
               CAST(SUM(sales_value) AS DOUBLE) AS monetary, MAX(trans_ts) AS last_ts
        FROM transaction_data GROUP BY household_key),
cu AS (SELECT household_key AS household_id, COUNT(DISTINCT coupon_upc) AS n
       FROM coupon_redempt GROUP BY household_key)
SELECT h.household_id, h.frequency, h.monetary,
       CAST((epoch_us(latest.mx + INTERVAL 1 DAY) - epoch_us(h.last_ts)) // 86400000000 AS BIGINT)
         AS recency,
       d.age_desc, d.marital_status_code, d.income_desc, d.homeowner_desc, d.hh_comp_desc,
       d.household_size_desc, d.kid_category_desc, CAST(COALESCE(cu.n, 0) AS BIGINT) AS coupon_uses
FROM hhc h CROSS JOIN latest LEFT JOIN demo d ON d.household_id = h.household_id
LEFT JOIN cu ON cu.household_id = h.household_id
