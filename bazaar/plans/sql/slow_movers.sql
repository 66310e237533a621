SELECT item, COUNT(*) AS sold, CAST(SUM(amount) AS BIGINT) AS credits, MAX(sale_date) AS last_sold,
       COUNT(DISTINCT vendor) AS vendors
FROM shop_sales WHERE item <> ''
GROUP BY item HAVING MAX(sale_date) < TIMESTAMP '2024-09-16 00:00:00'
