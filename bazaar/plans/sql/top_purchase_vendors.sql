WITH g AS (
  SELECT vendor, CAST(SUM(amount) AS BIGINT) AS credits, COUNT(*) AS purchases
  FROM shop_purchases WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY vendor)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, purchases DESC, vendor) AS INTEGER) AS rank, vendor, credits, purchases
FROM g ORDER BY rank LIMIT 10
