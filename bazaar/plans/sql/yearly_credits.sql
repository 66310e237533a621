SELECT strftime(sale_date, '%Y') AS year, CAST(SUM(amount) AS BIGINT) AS total_credits FROM shop_sales GROUP BY 1
UNION ALL
SELECT strftime(sale_date, '%Y') AS year, CAST(SUM(amount) AS BIGINT) AS total_credits FROM shop_purchases GROUP BY 1
