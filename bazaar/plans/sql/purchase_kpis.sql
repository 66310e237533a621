SELECT CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total_spent,
       COUNT(*) AS total_purchases,
       COALESCE(ROUND(AVG(amount)), 0.0) AS avg_purchase,
       COUNT(DISTINCT vendor) AS distinct_vendors
FROM shop_purchases WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00'
