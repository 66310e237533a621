SELECT strftime(sale_date, '%Y-%m') AS month, COUNT(*) AS purchases, CAST(SUM(amount) AS BIGINT) AS credits
FROM shop_purchases WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY 1 ORDER BY 1
