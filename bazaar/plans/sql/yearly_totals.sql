SELECT strftime(sale_date, '%Y') AS year, CAST(SUM(amount) AS BIGINT) AS total_amount, COUNT(*) AS total_sales
FROM shop_sales GROUP BY 1 ORDER BY 1
