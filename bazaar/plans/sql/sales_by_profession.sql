WITH g AS (
  SELECT COALESCE(profession, '(unknown)') AS profession, COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS credits,
         ROUND(AVG(amount)) AS avg_price
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, sales DESC, profession) AS INTEGER) AS rank,
       profession, sales, credits, avg_price
FROM g ORDER BY rank
