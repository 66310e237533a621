WITH p AS (
  SELECT customer_id, COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS credits, MAX(sale_date) AS last_sale
  FROM shop_sales GROUP BY customer_id)
SELECT p.customer_id, c.name, p.sales, p.credits, p.last_sale,
       CAST(DATE '2024-12-15' - CAST(p.last_sale AS DATE) AS INTEGER) AS days_quiet
FROM p LEFT JOIN shop_customers c ON c.id = p.customer_id
WHERE p.sales >= 5 AND p.last_sale < TIMESTAMP '2024-06-18 00:00:00'
