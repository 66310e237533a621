WITH g AS (
  SELECT COALESCE(category, '(uncategorized)') AS category, COUNT(*) AS purchases, CAST(SUM(amount) AS BIGINT) AS credits,
         ROUND(AVG(amount)) AS avg_price
  FROM shop_purchases WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, purchases DESC, category) AS INTEGER) AS rank,
       category, purchases, credits, avg_price
FROM g ORDER BY rank
