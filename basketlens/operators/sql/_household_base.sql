WITH hh AS (
  SELECT household_key AS household_id,
         SUM(sales_value) AS ts,
         COUNT(DISTINCT basket_id) AS bc,
         MAX(day) AS last_day,
         COALESCE(SUM(ABS(retail_disc)), 0) AS rd,
         COALESCE(SUM(ABS(coupon_disc)), 0) AS cd
  FROM transaction_data GROUP BY household_key),
edges AS (SELECT quantile_cont(CAST(bc AS DOUBLE), [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM hh),
lastday AS (SELECT MAX(day) AS d FROM transaction_data),
coupons AS (SELECT household_key AS household_id, COUNT(*) AS n
            FROM coupon_redempt GROUP BY household_key),
demo AS (SELECT DISTINCT household_key AS household_id, age_desc, marital_status_code,
                income_desc, homeowner_desc, hh_comp_desc, household_size_desc, kid_category_desc
         FROM hh_demographic),
tiered AS (
  SELECT hh.*,
    CASE WHEN ts > 0 AND ts <= 1000 THEN 'Low' WHEN ts > 1000 AND ts <= 2500 THEN 'Avg'
         WHEN ts > 2500 AND ts <= 5000 THEN 'High' WHEN ts > 5000 THEN 'VIP' END AS segment,
    CASE WHEN bc < e[1] THEN NULL WHEN bc <= e[2] THEN 'Rare' WHEN bc <= e[3] THEN 'Occasional'
         WHEN bc <= e[4] THEN 'Frequent' WHEN bc <= e[5] THEN 'Very Frequent' END
      AS frequency_segment
  FROM hh, edges),
features AS (
  SELECT t.household_id, CAST(t.ts AS DOUBLE) AS total_sales, CAST(t.bc AS BIGINT) AS basket_count,
    CAST(t.ts AS DOUBLE) / t.bc AS avg_basket_size, t.segment, t.frequency_segment,
    COALESCE(t.segment, 'nan') || ' - ' || COALESCE(t.frequency_segment, 'nan') AS overall_segment,
    CAST(l.d - t.last_day AS BIGINT) AS recency,
    CAST(t.rd AS DOUBLE) AS total_retail_disc, CAST(t.cd AS DOUBLE) AS total_coupon_disc,
    CAST(t.rd + t.cd AS DOUBLE) AS total_discount,
    CAST(COALESCE(c.n, 0) AS BIGINT) AS total_coupons_redeemed,
    CASE WHEN t.ts = 0 THEN (CASE WHEN t.rd + t.cd = 0 THEN 0.0 ELSE CAST('Infinity' AS DOUBLE) END)
         ELSE CAST(t.rd + t.cd AS DOUBLE) / CAST(t.ts AS DOUBLE) END AS discount_ratio,
    d.age_desc, d.marital_status_code, d.income_desc, d.homeowner_desc, d.hh_comp_desc,
    d.household_size_desc, d.kid_category_desc
  FROM tiered t CROSS JOIN lastday l
  LEFT JOIN coupons c ON c.household_id = t.household_id
  LEFT JOIN demo d ON d.household_id = t.household_id)
