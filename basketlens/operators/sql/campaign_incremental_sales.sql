, buyers AS (SELECT DISTINCT household_key FROM transaction_data),
days AS (SELECT min(day) AS first_day, max(day) AS last_day FROM transaction_data),
groups AS (
    SELECT c.campaign, c.start_day, c.end_day, b.household_key,
           EXISTS (FROM campaign_table t WHERE t.campaign = c.campaign
                   AND t.household_key = b.household_key) AS targeted
    FROM campaign_desc c CROSS JOIN buyers b
), spend AS (
    SELECT g.campaign, g.household_key, g.targeted,
           coalesce(sum(t.sales_value) FILTER (t.day < g.start_day), 0) AS before,
           coalesce(sum(t.sales_value) FILTER (t.day >= g.start_day), 0) AS during
    FROM groups g LEFT JOIN transaction_data t ON t.household_key = g.household_key
     AND t.day BETWEEN 2 * g.start_day - g.end_day - 1 AND g.end_day
    GROUP BY ALL
), means AS (
    SELECT campaign, count(*) FILTER (targeted) AS nt, count(*) FILTER (NOT targeted) AS nc,
           (sum(before) FILTER (targeted))::DOUBLE / nullif(nt, 0) AS tb,
           (sum(during) FILTER (targeted))::DOUBLE / nullif(nt, 0) AS td,
           (sum(before) FILTER (NOT targeted))::DOUBLE / nullif(nc, 0) AS cb,
           (sum(during) FILTER (NOT targeted))::DOUBLE / nullif(nc, 0) AS cd
    FROM spend GROUP BY campaign
), checked AS (
    SELECT c.campaign, c.end_day >= c.start_day AND c.end_day <= last_day
           AND 2 * c.start_day - c.end_day - 1 >= first_day AS covered
    FROM campaign_desc c, days
)
SELECT m.campaign AS campaign_id, nt AS targeted_households, nc AS control_households,
       CASE WHEN covered THEN tb END AS targeted_before, CASE WHEN covered THEN td END AS targeted_during,
       CASE WHEN covered THEN cb END AS control_before, CASE WHEN covered THEN cd END AS control_during,
       CASE WHEN covered THEN nt * ((td - tb) - (cd - cb)) END AS incremental_sales
FROM means m JOIN checked USING (campaign)
