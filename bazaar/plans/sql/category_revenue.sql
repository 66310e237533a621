SELECT COALESCE(category, 'Uncategorized') AS category, CAST(SUM(amount) AS BIGINT) AS revenue, COUNT(*) AS orders
FROM shop_sales GROUP BY 1 ORDER BY revenue DESC, category
