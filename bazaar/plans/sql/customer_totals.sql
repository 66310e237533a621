SELECT c.id, c.name, CAST(COALESCE(SUM(s.amount), 0) AS BIGINT) AS total_spent, COUNT(s.id) AS total_purchases
FROM shop_customers c LEFT JOIN shop_sales s ON s.customer_id = c.id
GROUP BY c.id, c.name
