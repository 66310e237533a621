WITH g AS (
  SELECT COALESCE(category, '(uncategorized)') AS category, COUNT(*) AS sales,
         CAST(SUM(amount) AS BIGINT) AS credits, ROUND(AVG(amount)) AS avg_price
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2024-11-15 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, credits DESC, category) AS INTEGER) AS rank,
       category, sales, credits, avg_price
FROM g ORDER BY rank LIMIT 20
