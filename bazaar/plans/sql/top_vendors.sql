WITH g AS (
  SELECT vendor, CAST(SUM(amount) AS BIGINT) AS credits, COUNT(*) AS sales
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00' GROUP BY vendor)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, sales DESC, vendor) AS INTEGER) AS rank, vendor, credits, sales
FROM g ORDER BY rank LIMIT 10
