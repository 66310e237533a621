WITH s AS (
  SELECT COALESCE(SUM(amount), 0) AS rev, COUNT(*) AS n, COALESCE(ROUND(AVG(amount)), 0) AS avg_sale,
         COUNT(DISTINCT item) AS items, COUNT(DISTINCT customer_id) AS customers
  FROM shop_sales WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00'),
p AS (
  SELECT COALESCE(SUM(amount), 0) AS spent, COALESCE(ROUND(AVG(amount)), 0) AS avg_purchase,
         COUNT(DISTINCT vendor) AS vendors
  FROM shop_purchases WHERE sale_date >= TIMESTAMP '2023-12-15 00:00:00')
SELECT 'total_revenue' AS metric, CAST(rev AS DOUBLE) AS value FROM s
UNION ALL SELECT 'total_spent', CAST(spent AS DOUBLE) FROM p
UNION ALL SELECT 'gross_margin', CAST(s.rev - p.spent AS DOUBLE) FROM s, p
UNION ALL SELECT 'total_sales', CAST(n AS DOUBLE) FROM s
UNION ALL SELECT 'avg_sale', CAST(avg_sale AS DOUBLE) FROM s
UNION ALL SELECT 'avg_purchase', CAST(avg_purchase AS DOUBLE) FROM p
UNION ALL SELECT 'distinct_items', CAST(items AS DOUBLE) FROM s
UNION ALL SELECT 'active_customers', CAST(customers AS DOUBLE) FROM s
UNION ALL SELECT 'vendors_purchased_from', CAST(vendors AS DOUBLE) FROM p
