WITH g AS (
  SELECT item, CAST(SUM(amount) AS BIGINT) AS credits, COUNT(*) AS sold, MAX(sale_date) AS last_sold
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, sold DESC, item) AS INTEGER) AS rank, item, credits, sold, last_sold
FROM g ORDER BY rank LIMIT 10
