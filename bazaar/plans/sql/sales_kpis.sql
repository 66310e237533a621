SELECT CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total_revenue,
       COUNT(*) AS total_sales,
       COALESCE(ROUND(AVG(amount)), 0.0) AS avg_sale,
       CAST(COALESCE(MAX(amount), 0) AS BIGINT) AS max_sale,
       COUNT(DISTINCT item) AS distinct_items,
       COUNT(DISTINCT customer_id) AS distinct_customers
FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00'
