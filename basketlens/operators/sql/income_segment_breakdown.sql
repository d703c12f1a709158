SELECT income_desc, segment, CAST(COUNT(*) AS BIGINT) AS households,
       CAST(SUM(COUNT(*)) OVER (PARTITION BY income_desc) AS BIGINT) AS income_total
FROM features f WHERE income_desc IS NOT NULL AND segment IS NOT NULL
  AND household_id IN (SELECT household_id FROM demo)
GROUP BY income_desc, segment
