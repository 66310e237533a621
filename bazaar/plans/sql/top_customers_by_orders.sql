WITH g AS (
  SELECT customer_id, CAST(SUM(amount) AS BIGINT) AS credits, COUNT(*) AS orders,
         MIN(sale_date) AS first, MAX(sale_date) AS last
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY customer_id),
k AS (SELECT g.*, c.name AS customer FROM g JOIN shop_customers c ON c.id = g.customer_id)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, credits DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer, credits, orders, first, last
FROM k ORDER BY rank LIMIT 10
