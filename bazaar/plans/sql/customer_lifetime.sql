SELECT c.id, c.name, CAST(SUM(s.amount) AS BIGINT) AS lifetime_spent, COUNT(*) AS purchases,
       MIN(CAST(s.sale_date AS DATE)) AS first_purchase, MAX(CAST(s.sale_date AS DATE)) AS last_purchase,
       -- exact half-away-from-zero rounding of the mean to cents
       CAST((200 * SUM(s.amount) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_ticket
FROM shop_customers c JOIN shop_sales s ON s.customer_id = c.id
GROUP BY c.id, c.name
ORDER BY lifetime_spent DESC, c.id
