SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(hour(sale_date) AS INTEGER) AS hour,
       COUNT(*) AS sales, CAST(SUM(amount) AS BIGINT) AS credits
FROM shop_sales WHERE sale_date <> CAST(CAST(sale_date AS DATE) AS TIMESTAMP)
GROUP BY 1, 2
