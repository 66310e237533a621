WITH g AS (
  SELECT item, COUNT(*) AS sold, CAST(SUM(amount) AS BIGINT) AS credits, MAX(sale_date) AS last_sold
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2024-11-15 00:00:00' GROUP BY item HAVING COUNT(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY last_sold DESC, sold DESC, credits DESC, item) AS INTEGER) AS rank,
       item, sold, credits, last_sold
FROM g ORDER BY rank LIMIT 20
