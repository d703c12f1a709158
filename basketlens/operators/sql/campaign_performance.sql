, targeted AS (SELECT DISTINCT campaign, household_key FROM campaign_table),
promoted AS (
    SELECT d.campaign, sum(t.sales_value) AS sales, sum(abs(t.coupon_disc)) AS discount
    FROM campaign_desc d JOIN targeted USING (campaign)
    JOIN transaction_data t ON t.household_key = targeted.household_key
                           AND t.day BETWEEN d.start_day AND d.end_day
    WHERE EXISTS (FROM coupon c WHERE c.campaign = d.campaign AND c.product_id = t.product_id)
    GROUP BY d.campaign
), counted AS (
    SELECT d.campaign, d.description,
           (SELECT count(*) FROM targeted t WHERE t.campaign = d.campaign) AS reached,
           (SELECT count(*) FROM targeted t WHERE t.campaign = d.campaign
              AND t.household_key IN (SELECT r.household_key FROM coupon_redempt r
                                      WHERE r.campaign = d.campaign)) AS redeeming,
           (SELECT count(*) FROM coupon_redempt r WHERE r.campaign = d.campaign) AS redemptions
    FROM campaign_desc d
)
SELECT campaign AS campaign_id, description, reached AS targeted_households,
       redeeming AS redeeming_households,
       redeeming::DOUBLE / nullif(reached, 0) AS redemption_rate, redemptions,
       coalesce(sales, 0)::DOUBLE AS promoted_sales, coalesce(discount, 0)::DOUBLE AS coupon_discount
FROM counted LEFT JOIN promoted USING (campaign)
